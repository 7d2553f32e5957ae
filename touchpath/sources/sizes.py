"""Estimate a DataFrame's size and cost from its query plan, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchpath.settings import SMALL_INPUT_BYTES, get_setting


def input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the largest input table. Unknown sizes are reported as a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether every input table is small enough for a single task to process cheaply."""
    return input_bytes(df) <= get_setting(df.sparkSession, SMALL_INPUT_BYTES)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the physical plan has no shuffle or broadcast exchange."""
    return "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
