"""Small synthetic test corpora, including edge cases."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import literal_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "vé", "xo", "ul", "an", "ñi", "der"]

# Covers nulls in every column, blank text, ties, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (-1, None, "a"),
    (-2, "", None),
    (-3, " \t\r\n\v\f", "b"),
    (None, "a row without an id", "a"),
    (None, None, None),
    (-4, "Twice the SAME row, word for word", "b"),
    (-4, "Twice the SAME row, word for word", "b"),
    (-5, "one id", "a"),
    (-5, "with two different texts", "a"),
    (-6, "ÉCOLE İ ß\u00a0no-break \x00 \x1f \U0001f600 e\u0301 \u0301x", "é"),
    (2**63 - 1, "x", "a"),
    (-(2**63), "x", "a"),
]
LONG_ROWS = [(-7, "ab cd " * 400_000 + "the very end", "a"), (-8, "y" * 50_000, "b")]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    *"row text_key key_hash node draw bucket offset count position fingerprint root label".split(),
    *"other_doc_id copies copy rows group length size vector digest payload tokens key".split(),
    *"basket site original rank block part statistics items".split(),
    "with.dot",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    ]
    for end in range(rng.randrange(4, 9), n_words - 1, 9):
        words[end : end + 2] = f"{words[end]}.", words[end + 1].capitalize()
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of documents from ``(doc_id, text, source)`` tuples."""
    return literal_frame(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize text into words, lowercasing ASCII letters only."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(pattern, (text or "").translate(lowercase_table))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
