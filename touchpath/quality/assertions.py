"""Declarative column-level data tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from touchpath.functions.sql_text import is_in, quoted
from touchpath.operators.skew import salted_join

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Assertion:
    """A data test on a single column."""

    column: str
    kind: str
    allowed: tuple[str, ...] = ()

    def suspects(self) -> str:
        """Return a SQL predicate matching failing rows, or potential duplicates for a uniqueness test."""
        return {
            UNIQUE: f"{self.column} is not null",
            NOT_NULL: f"{self.column} is null",
            ACCEPTED_VALUES: f"{self.column} is not null and not {is_in(self.column, self.allowed)}",
        }[self.kind]

    def offending_rows(self, df: DataFrame) -> DataFrame:
        """Return the full rows that fail the test."""
        candidates = df.where(self.suspects())
        if self.kind != UNIQUE:
            return candidates
        duplicate_keys = (
            candidates.groupBy(self.column)
            .agg(F.count("*").alias("_copies"))
            .where("_copies > 1")
        )
        return salted_join(
            candidates, duplicate_keys, [self.column], "left_semi"
        ).select(*df.columns)


def unique(column: str) -> Assertion:
    """Create a test that counts one failure per duplicated non-null value."""
    return Assertion(column, UNIQUE)


def not_null(column: str) -> Assertion:
    """Create a test that counts one failure per row where the column is null."""
    return Assertion(column, NOT_NULL)


def accepted_values(column: str, *allowed: str) -> Assertion:
    """Create a test that counts one failure per distinct non-null value not in ``allowed``."""
    return Assertion(column, ACCEPTED_VALUES, allowed)


def primary_key(column: str) -> tuple[Assertion, Assertion]:
    """Create the unique and not-null tests for a primary key."""
    return unique(column), not_null(column)


def find_failing_values(df: DataFrame, assertions: Sequence[Assertion]) -> DataFrame:
    """Return one row per test and failing ``value``, with its ``occurrences``.

    All tests share a single scan. If they only check for nulls, Parquet statistics are sufficient.
    """
    candidates = df.where(" or ".join(test.suspects() for test in assertions))
    values_sql = ", ".join(
        f"if({test.suspects()}, nvl(string({test.column}), ''), null)"
        for test in assertions
    )
    values = candidates.selectExpr(
        f"posexplode(array({values_sql})) as (number, value)"
    ).where("value is not null")
    tests_sql = ", ".join(
        f"struct({quoted(test.column)} as column_name, '{test.kind}' as test)"
        for test in assertions
    )
    value_counts = (
        values.groupBy("value", "number")
        .count()
        .selectExpr(f"array({tests_sql})[number] as of", "*")
    )
    return value_counts.where(f"of.test != '{UNIQUE}' or count > 1").selectExpr(
        "of.*",
        f"if(of.test = '{NOT_NULL}', null, value) as value",
        "count as occurrences",
    )


def count_failures(df: DataFrame, assertions: Sequence[Assertion]) -> list[int]:
    """Return the failure count of each test."""
    if not assertions:
        return []
    count_expr = expr(f"sum(if(test = '{NOT_NULL}', occurrences, 1))")
    failures_per_test = (
        find_failing_values(df, assertions)
        .groupBy("column_name", "test")
        .agg(count_expr)
    )
    failure_counts = {
        (column, kind): count for column, kind, count in failures_per_test.collect()
    }
    return [failure_counts.get((test.column, test.kind), 0) for test in assertions]
