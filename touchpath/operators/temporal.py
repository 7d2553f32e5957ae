"""Temporal joins: enrich each primary activity with measures over the same customer's other activities.

There are twelve relationships, each combining a temporal relation (ever, before, after, in between)
with a measure (first, last or an aggregate). Activities are never joined pairwise. Primary and
appended activities share one timeline, and every measure is a window aggregate over it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchpath.functions.sql_text import is_in, quoted
from touchpath.functions.times import bucket_offset, time_bucket
from touchpath.operators.timeline import (
    Timeline,
    running_count,
    earlier,
    later,
    merge_partials_sql,
    overall,
)

_PRIMARY = -1


class TemporalRelation(Enum):
    """When an appended activity must occur relative to the same customer's primary activity."""

    EVER = "at any time"
    BEFORE = "strictly before it"
    AFTER = "strictly after it"
    IN_BETWEEN = "strictly after it, and not after the customer's next primary"


@dataclass(frozen=True)
class Measure:
    """An aggregate over appended activities: ``fold`` of an SQL ``value``, wrapped in the ``result`` template."""

    fold: str
    value: str
    result: str = "{}"


def first(column: str) -> Measure:
    """Select a column from the first appended activity, ordered by timestamp and then id."""
    return Measure("min", f"struct(ts, activity_id, {column} as value)", "{}.value")


def last(column: str) -> Measure:
    """Select a column from the last appended activity, ordered by timestamp and then id."""
    return replace(first(column), fold="max")


def count() -> Measure:
    """Count the appended activities."""
    return total("1")


def total(column: str) -> Measure:
    """Sum a column's non-null values, defaulting to 0 if there are none."""
    return Measure("sum", column, "nvl({}, 0)")


def smallest(column: str) -> Measure:
    """Take the minimum of a column's non-null values."""
    return Measure("min", column)


def largest(column: str) -> Measure:
    """Take the maximum of a column's non-null values."""
    return Measure("max", column)


@dataclass(frozen=True, eq=False)
class AppendSpec:
    """An activity to append, with one output column per measure.

    ``within`` sets an inclusive time limit for ``BEFORE`` and ``AFTER``. ``where`` is
    an SQL predicate that filters the appended activities, for instance by a feature.
    """

    activity: str
    span: TemporalRelation
    measures: Mapping[str, Measure]
    within: timedelta | None = None
    where: str | None = None

    def __post_init__(self) -> None:
        if self.within is not None:
            if self.span not in (
                TemporalRelation.BEFORE,
                TemporalRelation.AFTER,
            ) or self.within <= timedelta(0):
                raise ValueError(
                    "Only BEFORE and AFTER take a limit, and it must be positive."
                )

    def matches(self) -> str:
        """Return the SQL predicate that selects the stream rows to append."""
        return f"activity = {quoted(self.activity)} and ({self.where or 'true'})"


def temporal_join(
    stream: DataFrame,
    primary: str,
    specs: Sequence[AppendSpec],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per primary activity: ``activity_id``, ``customer``, ``ts``, ``keep`` and every measure.

    ``stream`` must be unique on ``activity`` and ``activity_id``. Rows with a null customer or
    timestamp cannot match and are dropped. Specs with the same time limit share one shuffle.
    """
    measure_names = [name for spec in specs for name in spec.measures]
    columns = ["activity_id", "customer", "ts", *keep]
    if not measure_names or len({*columns, *measure_names}) != len(columns) + len(
        measure_names
    ):
        raise ValueError(
            "A temporal join needs at least one measure, and each needs a name of its own."
        )
    valid_df = stream.where("customer is not null and ts is not null")
    measure_dfs = [
        _join_within(
            valid_df,
            primary,
            [s for s in specs if s.within == time_limit],
            columns,
            time_limit,
        )
        for time_limit in dict.fromkeys(spec.within for spec in specs)
    ]
    joined_df = reduce(
        lambda left, right: left.join(right.drop(*columns[1:]), "activity_id"),
        measure_dfs,
    )
    return joined_df.select(*columns, *measure_names)


def _join_within(
    stream: DataFrame,
    primary: str,
    specs: Sequence[AppendSpec],
    columns: list[str],
    time_limit: timedelta | None,
) -> DataFrame:
    roles_df = _expand_roles(stream, primary, specs, columns)
    timeline = (
        _unbounded_aggregates(roles_df, specs)
        if time_limit is None
        else _sliding_aggregates(roles_df, specs, time_limit)
    )
    result_exprs = [
        f"{m.result.format(name)} as {name}"
        for spec in specs
        for name, m in spec.measures.items()
    ]
    return timeline.rows.where(f"_role = {_PRIMARY}").selectExpr(
        *columns, *result_exprs
    )


def _expand_roles(
    stream: DataFrame, primary: str, specs: Sequence[AppendSpec], columns: list[str]
) -> DataFrame:
    """Explode activities into one row per role. ``_tie`` breaks timestamp ties so before and after are strict."""

    def build_role_expr(condition: str, role: int, tiebreaker: int, shift: int) -> str:
        return f"if({condition}, struct({role} as _role, {tiebreaker} as _tie, {shift} as _shift), null)"

    role_exprs = [build_role_expr(f"activity = {quoted(primary)}", _PRIMARY, 0, 0)]
    value_exprs = []
    for role, spec in enumerate(specs):
        tiebreaker = 1 if spec.span is TemporalRelation.BEFORE else -1
        role_exprs += [
            build_role_expr(spec.matches(), role, tiebreaker, shift)
            for shift in ([0, tiebreaker] if spec.within else [0])
        ]
        value_exprs += [
            f"if(_role = {role}, {measure.value}, null) as {name}"
            for name, measure in spec.measures.items()
        ]
    filtered_df = stream.where(
        is_in("activity", [primary, *(spec.activity for spec in specs)])
    )
    exploded_df = filtered_df.selectExpr(
        "*", f"inline(array({', '.join(role_exprs)}))"
    ).where("_role is not null")
    return exploded_df.selectExpr(*columns, "_role", "_tie", "_shift", *value_exprs)


def _unbounded_aggregates(roles_df: DataFrame, specs: Sequence[AppendSpec]) -> Timeline:
    agg_builders = {
        TemporalRelation.EVER: overall,
        TemporalRelation.BEFORE: earlier,
        TemporalRelation.AFTER: later,
        TemporalRelation.IN_BETWEEN: overall,
    }
    customer_aggs, between_aggs = {}, {}
    for spec in specs:
        aggregates = (
            between_aggs if spec.span is TemporalRelation.IN_BETWEEN else customer_aggs
        )
        aggregates |= {
            name: agg_builders[spec.span](m.fold, name)
            for name, m in spec.measures.items()
        }
    timeline = Timeline.of(
        roles_df, ["customer"], ["ts", "_tie", "activity_id", "_role"]
    )
    if customer_aggs:
        timeline = timeline.running(**customer_aggs)
    if between_aggs:
        timeline = timeline.running(
            _primaries=running_count(f"_role = {_PRIMARY}")
        ).running(["_primaries"], **between_aggs)
    return timeline


def _sliding_aggregates(
    roles_df: DataFrame, specs: Sequence[AppendSpec], time_limit: timedelta
) -> Timeline:
    """Compute sliding window aggregates in linear time.

    With time buckets of length ``time_limit``, a primary activity's window covers part of its own bucket
    plus the complementary part of the adjacent one. Each appended activity is assigned to both buckets.
    """
    bucket = time_bucket("ts", time_limit) + col("_shift")
    offset = bucket_offset("ts", time_limit)
    bucketed_df = roles_df.withColumns({"_block": bucket, "_offset": offset})
    partial_aggs, merge_exprs = {}, {}
    for spec in specs:
        current_agg, adjacent_agg = (
            (earlier, later)
            if spec.span is TemporalRelation.BEFORE
            else (later, earlier)
        )
        for name, measure in spec.measures.items():
            partial_aggs[f"_own_{name}"] = current_agg(
                measure.fold, f"if(_shift = 0, {name}, null)"
            )
            partial_aggs[f"_beyond_{name}"] = adjacent_agg(
                measure.fold, f"if(_shift = 0, null, {name})"
            )
            merge_exprs[name] = merge_partials_sql(
                measure.fold, f"_own_{name}", f"_beyond_{name}"
            )
    timeline = Timeline.of(
        bucketed_df, ["customer", "_block"], ["_offset", "_tie", "activity_id", "_role"]
    )
    return timeline.running(**partial_aggs).with_columns(**merge_exprs)
