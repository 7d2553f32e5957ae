"""Helpers for building expressions as Spark SQL strings.

Transformations shared by all jobs are written this way. Each ``Column`` operator requires several Py4J calls
into the JVM, which adds up to most of a second per job; a SQL expression requires only one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(column: str, values: Iterable[str]) -> str:
    """Return a SQL ``IN`` predicate for the given strings, or ``false`` if there are none."""
    literals = ", ".join(map(quoted, values))
    return f"({column} in ({literals}))" if literals else "false"


def with_columns(rows: DataFrame, **columns: str | Column) -> DataFrame:
    """Add or replace columns like ``DataFrame.withColumns``, also accepting SQL expression strings."""
    return rows.withColumns(
        {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in columns.items()
        }
    )
