"""State store configuration and stateful streaming operators.

Late data must be processed no matter how late it is, so no stream uses a watermark and state grows
with the data. It is therefore stored in RocksDB on executor disks, backed by the checkpoint.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchpath.settings import lent_settings

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query with ``STATE_STORE_SETTINGS`` and an optional number of state ``partitions``.

    Explicit session settings take precedence. A query copies its configuration at startup, so the
    session's original settings are restored immediately afterward.
    """
    defaults = STATE_STORE_SETTINGS | (
        {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    )
    with _query_start_lock:
        missing_settings = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        with lent_settings(spark, missing_settings):
            return writer.start()


def aggregate_running_totals(
    df: DataFrame, keys: list[str], *agg_exprs: Column
) -> DataFrame:
    """Return running aggregates and an ``is_new`` flag for each key in a micro-batch. Requires update mode.

    Spark's streaming deduplication shuffles every duplicate to the task that owns the key, so a tracking
    tag firing in a loop would overload it. An aggregation combines duplicates map-side instead.
    """
    # current_timestamp() is the same for every row in a micro-batch and is stable across retries.
    timestamped = df.withColumn("_batch_at", current_timestamp())
    return timestamped.groupBy(*keys).agg(
        expr("min(_batch_at) = max(_batch_at) as is_new"), *agg_exprs
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode."""
    return aggregate_running_totals(df, df.columns).where("is_new").drop("is_new")
