"""Estimate audience sizes with sketches that can be merged across days and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
    xxhash64,
)

from touchpath.functions.times import utc_date
from touchpath.models.activity import (
    FORM_SUBMITTED,
    SESSION_STARTED,
    distinct_activities,
)
from touchpath.models.journeys import CHANNEL
from touchpath.operators.ranges import range_join
from touchpath.operators.ranking import with_row_number

# 2 ** 14 buckets per sketch give a standard error of 0.8%, and exact counts for small audiences.
SKETCH_BITS = 14

_AUDIENCES = {
    "visitors": SESSION_STARTED.event_name,
    "converters": FORM_SUBMITTED.event_name,
}


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ``visitors`` and ``converters`` per UTC day and channel."""
    filtered = events.where(
        col("event_name").isin(*_AUDIENCES.values()) & col("user_pseudo_id").isNotNull()
    )
    # Hash the cookie ID first: sketches ignore the empty string, which is a valid ID.
    sketches = [
        expr(
            f"hll_sketch_agg(if(event_name = '{event}', xxhash64(user_pseudo_id), null), {SKETCH_BITS}) {name}"
        )
        for name, event in _AUDIENCES.items()
    ]
    return filtered.groupBy(utc_date("event_timestamp").alias("day"), *CHANNEL).agg(
        *sketches
    )


def rolling_reach(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct visitors and converters over the trailing ``days``. Each window has one row per date."""
    window = (
        Window.partitionBy(*CHANNEL).orderBy(unix_date("day")).rangeBetween(1 - days, 0)
    )
    reach = {
        f"{name}_{days}d": hll_sketch_estimate(hll_union_agg(name).over(window))
        for name in _AUDIENCES
    }
    return sketches.withColumns(reach).drop(*_AUDIENCES)


def medium_overlap(events: DataFrame) -> DataFrame:
    """Estimate the size of the audience union and intersection for each pair of mediums.

    Each medium is aggregated into one theta sketch and only the sketches are compared, so the cost per
    customer doesn't depend on how many mediums that customer used.
    """
    sessions = distinct_activities(
        events.where("user_pseudo_id is not null"), [SESSION_STARTED], "medium"
    )
    audience = theta_sketch_agg(xxhash64("customer"), SKETCH_BITS).alias("audience")
    mediums = with_row_number(
        sessions.where("medium is not null").groupBy("medium").agg(audience),
        "place",
        ["medium"],
    )
    mediums_a, mediums_b = (
        mediums.selectExpr(*(f"{c} as {c}_{side}" for c in mediums.columns))
        for side in "ab"
    )
    pairs = range_join(
        mediums_b, mediums_a, keys=[], position="place_a", low="1", high="place_b - 1"
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", SKETCH_BITS)
    )
    overlap = theta_sketch_estimate(theta_intersection("audience_a", "audience_b"))
    return pairs.select(
        "medium_a",
        "medium_b",
        union_size.alias("either_visitors"),
        least(overlap, union_size).alias("shared_visitors"),
    )
