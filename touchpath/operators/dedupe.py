"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return each key with the ``order_by`` columns of its first row and any SQL aggregates in ``extra_aggs``.

    Rows are ordered ascending with nulls last. This uses an aggregation rather than a ranking window, so
    duplicates are combined before the shuffle and even a hot key shuffles only one row per input
    partition. It also works on streaming DataFrames.
    """
    sort_fields = ", ".join(
        f"{column} is null as {column}_is_null, {column}" for column in order_by
    )
    aggregates = [
        expr(f"{sql} as {name}")
        for name, sql in {"_first": f"min(struct({sort_fields}))", **extra_aggs}.items()
    ]
    return (
        rows.groupBy(*keys)
        .agg(*aggregates)
        .selectExpr(*keys, *(f"_first.{column}" for column in order_by), *extra_aggs)
    )
