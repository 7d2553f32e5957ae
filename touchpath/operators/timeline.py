"""Skew-tolerant window aggregates over each key's ordered rows.

A plain window sends all rows of a key to one task, which a bot or the null customer would
overwhelm. Here hot keys are range-partitioned into slices of roughly equal size. Each slice computes
the window locally, then merges in the partial aggregates of the preceding or following slices.
Non-hot keys are processed separately and only incur the cost of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from touchpath.functions.sql_text import with_columns
from touchpath.operators.skew import HotKeys, null_safe_join
from touchpath.sources.scratch import materialize, materialize_if_expensive, stored

SLICE = "_slice"

_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def merge_partials_sql(fold: str, left: str, right: str) -> str:
    """Return SQL that merges two partial ``sum``, ``min`` or ``max`` aggregates. Null means no rows."""
    return _MERGE_TEMPLATES[fold].format(left, right)


@dataclass(frozen=True)
class WindowFrame:
    """The frame bounds and sort direction of a window."""

    bounds: str
    direction: str = "asc"

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        """Build the SQL ``OVER`` clause."""
        ordering = ", ".join(f"{column} {self.direction}" for column in order_by)
        return f"over (partition by {', '.join(partition_by)} order by {ordering} {self.bounds})"


_PRECEDING_FRAME = WindowFrame("rows between unbounded preceding and 1 preceding")
_CUMULATIVE_FRAME = WindowFrame("rows between unbounded preceding and current row")
_FULL_FRAME = WindowFrame("rows between unbounded preceding and unbounded following")
# Spark recomputes a frame that is unbounded only at its end for every row, so reverse the sort instead.
_FOLLOWING_FRAME = replace(_PRECEDING_FRAME, direction="desc")


@dataclass(frozen=True)
class WindowAggregate:
    """A windowed ``sum``, ``min`` or ``max`` of an SQL expression; null if the frame has no non-null values.

    ``function`` runs over the ``rows`` frame within a slice, and ``fold`` over the ``slices`` frame across slices.
    """

    value: str
    function: str
    rows: WindowFrame
    fold: str
    slices: WindowFrame

    def completed(self, local: str, cross_slice: str) -> str:
        """Return SQL for the final aggregate. A full frame already includes the local slice, so avoid counting it twice."""
        return (
            f"coalesce({cross_slice}, {local})"
            if self.slices == _FULL_FRAME
            else merge_partials_sql(self.fold, local, cross_slice)
        )


def earlier(fold: str, value: str) -> WindowAggregate:
    """Aggregate over the rows preceding the current row."""
    return WindowAggregate(value, fold, _PRECEDING_FRAME, fold, _PRECEDING_FRAME)


def later(fold: str, value: str) -> WindowAggregate:
    """Aggregate over the rows following the current row."""
    return WindowAggregate(value, fold, _FOLLOWING_FRAME, fold, _FOLLOWING_FRAME)


def overall(fold: str, value: str) -> WindowAggregate:
    """Aggregate over the entire window partition, including the current row."""
    return WindowAggregate(value, fold, _FULL_FRAME, fold, _FULL_FRAME)


def running_count(condition: str = "true") -> WindowAggregate:
    """Count the rows that meet a condition, up to and including the current row."""
    return WindowAggregate(
        f"if({condition}, 1, 0)", "sum", _CUMULATIVE_FRAME, "sum", _PRECEDING_FRAME
    )


def next_value(column: str) -> WindowAggregate:
    """Take the ``lead`` of the first sort column, which must be non-null. Unlike ``later``, this needs no second sort."""
    return WindowAggregate(
        column, "lead", WindowFrame(bounds=""), "min", _FOLLOWING_FRAME
    )


@dataclass(frozen=True, eq=False)
class Timeline:
    """Rows ordered within each key, with hot keys split into slices. Null is treated as a regular key."""

    ordinary: DataFrame
    slices: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot: HotKeys | None = None,
    ) -> Timeline:
        """Detect and slice the hot keys. ``order_by`` sorts ascending and must be unique within each key.

        Passing ``hot``, which may cover a subset of the key columns, skips hot key detection and input
        materialization, so ``df`` should be cheap to re-read.
        """
        if hot is None:
            df = materialize_if_expensive(df)
            hot = HotKeys.find(df, keys)
        if not hot:
            return cls(df, None, keys, order_by, hot)
        partitioned_df = df.where(hot.holds()).repartitionByRange(
            sum(hot.parts.values()), *keys, *order_by
        )
        # Range boundaries are nondeterministic, so materialize the slices to keep them stable.
        slices_df = materialize(partitioned_df.withColumn(SLICE, spark_partition_id()))
        return cls(df.where(~hot.holds()), slices_df, keys, order_by, hot)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return (
            self.ordinary.unionByName(self.slices.drop(SLICE))
            if self.hot
            else self.ordinary
        )

    def including(self, df: DataFrame) -> Timeline:
        """Union in rows that have no hot keys. Call this before computing any aggregates."""
        return replace(self, ordinary=self.ordinary.unionByName(df))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a row-wise transformation, which must not drop columns or modify the key or sort columns."""
        return replace(
            self,
            ordinary=transform(self.ordinary),
            slices=transform(self.slices) if self.hot else None,
        )

    def stored(self) -> Timeline:
        """Materialize the aggregates added so far to avoid recomputing them downstream."""
        return self.map(stored)

    def where(self, condition: str) -> Timeline:
        """Filter rows by an SQL condition."""
        return self.map(lambda df: df.where(condition))

    def with_columns(self, **columns: str | Column) -> Timeline:
        """Add or replace columns other than the key and sort columns."""
        return self.map(lambda df: with_columns(df, **columns))

    def running(
        self, extra_keys: Sequence[str] = (), **aggregates: WindowAggregate
    ) -> Timeline:
        """Add window aggregates as columns, partitioned by the timeline's keys and ``extra_keys``.

        Each value of ``extra_keys`` must identify one contiguous run of rows, as a date or a running count does.
        """
        group_keys = [*self.keys, *extra_keys]
        ordinary_df = self._within(self.ordinary, group_keys, aggregates)
        if not self.hot:
            return replace(self, ordinary=ordinary_df)
        # The slices are read twice, so without materializing them each chained call would double the query plan.
        slices_df = stored(self.slices)
        slice_keys = [*group_keys, SLICE]
        # Safe to broadcast: only the first and last group of a slice can span other slices, so this has at
        # most two rows for each of at most MAX_PARTS + MAX_HOT_KEYS slices, regardless of input size.
        cross_slice_df = broadcast(self._across(slices_df, group_keys, aggregates))
        merge_exprs = {
            name: agg.completed(name, f"_carried.{name}")
            for name, agg in aggregates.items()
        }
        joined_df = null_safe_join(
            self._within(slices_df, slice_keys, aggregates),
            cross_slice_df,
            slice_keys,
            "left",
        )
        return replace(
            self,
            ordinary=ordinary_df,
            slices=with_columns(joined_df, **merge_exprs).drop("_carried"),
        )

    def _within(
        self,
        df: DataFrame,
        partition_by: list[str],
        aggregates: dict[str, WindowAggregate],
    ) -> DataFrame:
        window_exprs = {
            name: f"{agg.function}({agg.value}) {agg.rows.over(partition_by, self.order)}"
            for name, agg in aggregates.items()
        }
        return with_columns(df, **window_exprs)

    @staticmethod
    def _across(
        slices_df: DataFrame,
        group_keys: list[str],
        aggregates: dict[str, WindowAggregate],
    ) -> DataFrame:
        partial_aggs = [
            expr(f"{agg.fold}({agg.value}) as {name}")
            for name, agg in aggregates.items()
        ]
        slices_df = slices_df.groupBy(*group_keys, SLICE).agg(*partial_aggs)
        window_exprs = [
            f"{agg.fold}({name}) {agg.slices.over(group_keys, [SLICE])} as {name}"
            for name, agg in aggregates.items()
        ]
        windowed_df = slices_df.selectExpr(
            *group_keys,
            SLICE,
            *window_exprs,
            f"count(*) {_FULL_FRAME.over(group_keys, [SLICE])} as _slices",
        )
        return windowed_df.where("_slices > 1").selectExpr(
            *group_keys, SLICE, f"struct({', '.join(aggregates)}) as _carried"
        )
