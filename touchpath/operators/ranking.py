"""Ranking functions that avoid shuffling an entire group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchpath.operators.timeline import Timeline, running_count


def _build_timeline(
    df: DataFrame, within: Sequence[str], order_by: Sequence[str]
) -> Timeline:
    return Timeline.of(
        df.selectExpr("*", "0 as _everything"), within or ["_everything"], order_by
    )


def with_row_number(
    df: DataFrame, output_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a global, 1-based row number, sorting ascending by ``order_by``."""
    return (
        _build_timeline(df, (), order_by)
        .running(**{output_column: running_count()})
        .rows.drop("_everything")
    )


def with_rank(
    df: DataFrame,
    output_column: str,
    value_column: str,
    id_columns: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's rank within its group by descending ``value_column``. Ties share a rank, as in SQL ``RANK``."""
    timeline = _build_timeline(
        df.selectExpr("*", f"-{value_column} as _negated"),
        within,
        ["_negated", *id_columns],
    )
    timeline = timeline.running(_position=running_count()).running(
        ["_negated"], _among_ties=running_count()
    )
    return timeline.rows.selectExpr(
        *df.columns, f"_position - _among_ties + 1 as {output_column}"
    )
