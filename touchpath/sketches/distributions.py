"""Approximate percentiles and heavy hitters, computed without sorting or shuffling the input rows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
)

from touchpath.functions.times import micros_between
from touchpath.models.journeys import CHANNEL

PERCENTILES = (50, 90, 99)

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# Per-task sketches are pre-aggregated into this many groups to bound the fan-in of the final merge.
SKETCH_GROUPS = 512


def conversion_lags(credit: DataFrame) -> DataFrame:
    """Compute percentile and maximum touch-to-conversion lags in seconds, per channel of a credit table."""
    lag_seconds = micros_between("activity_at", "conversion_at") / 1e6
    channel_stats = credit.groupBy(*CHANNEL).agg(
        count("*").alias("conversions"),
        percentile_approx(
            lag_seconds, [p / 100 for p in PERCENTILES], RANK_ACCURACY
        ).alias("lags"),
        F.max(lag_seconds).alias("max_seconds"),
    )
    percentile_exprs = [
        f"lags[{index}] as p{p}_seconds" for index, p in enumerate(PERCENTILES)
    ]
    return channel_stats.selectExpr(
        *CHANNEL, "conversions", *percentile_exprs, "max_seconds"
    )


def heavy_hitters(
    rows: DataFrame, dimensions: Sequence[str], share: float
) -> DataFrame:
    """Find the values of each string dimension that occur in more than ``share`` of all rows, in one pass.

    Each task keeps a frequent-items sketch per dimension, so the long tail is never shuffled. Counts are
    never underestimated, and are overestimated by less than ``share / 20`` of the total row count.
    """
    max_items = ceil(1 / share)
    sketches = [
        expr(f"approx_top_k_accumulate({name}, {100 * max_items}) as {name}")
        for name in dimensions
    ]
    grouped = rows.withColumn("_group", spark_partition_id() % SKETCH_GROUPS).groupBy(
        "_group"
    )
    top_k_template = f"approx_top_k_estimate(approx_top_k_combine({{}}, {100 * max_items}), {2 * max_items})"
    map_entries = [f"'{name}', {top_k_template.format(name)}" for name in dimensions]
    summary = (
        grouped.agg(count("*").alias("_events"), *sketches)
        .groupBy(lit("all"))
        .agg(
            F.sum("_events").alias("total_events"),
            expr(f"map({', '.join(map_entries)}) as sketches"),
        )
    )
    top_items = summary.selectExpr(
        "explode(sketches) as (dimension, top)", "total_events"
    )
    counts = top_items.selectExpr(
        "dimension", "inline(top) as (item, events)", "total_events"
    )
    return counts.where(f"item is not null and events > {share} * total_events")
