"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. Null text is treated as empty, and text is never
truncated. Rows are keyed by ``doc_id`` and a hash of the text, so ids may be duplicated or null.
Other columns are either ignored or passed through, regardless of their names. Empty input produces
empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
