"""Reference SQL definitions for validating query results on a second engine.

Each is stored in the ``sql`` folder next to its query, uses the DuckDB dialect, and reads the input
tables by name. They favor obvious correctness over performance. A ``{{name}}`` placeholder inlines
another definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def find_definition_files() -> dict[str, Path]:
    """Map each definition name to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def definition(name: str) -> str:
    """Return the fully expanded SQL for the named definition."""
    return expand_definitions(find_definition_files()[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with that definition as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{definition(match[1])})", sql)
