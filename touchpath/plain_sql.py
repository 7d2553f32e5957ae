"""Reference implementations of each job, in plain DuckDB SQL over the input tables.

The ``sql`` folder of each package has one file per result. The queries are written for readability,
with self-joins and whole-table windows, and the tests compare the Spark jobs against them. Within a
query, ``{name}`` is a placeholder for the query of that name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by query name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_statement(name: str) -> str:
    """Expand the named query into a statement that depends only on the input tables."""
    return inline_subqueries(definitions()[name])


def inline_subqueries(sql: str) -> str:
    """Replace each ``{name}`` in a statement with a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{build_statement(match[1])})", sql
    )
