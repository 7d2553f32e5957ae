"""Shared corpus job helpers: materialization, size-limited broadcasts, id filters, deduplication and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from touchpath.sources.scratch import materialize, stored

# Config key for the maximum number of 8-byte keys to broadcast. Larger key sets use a shuffle join.
BROADCAST_KEY_LIMIT_CONF = "spark.touchpath.broadcastKeys"
DEFAULT_BROADCAST_KEY_LIMIT = 2_000_000


def materialize_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a large shuffle's result to shared storage, then trigger GC so Spark deletes the shuffle files.

    Spark frees shuffle files only when their plan is garbage collected, by default every 30 minutes.
    Without this, peak disk usage for a chain of stages is the sum of their shuffles instead of the largest.
    """
    materialized = materialize(df)
    df.sparkSession._jvm.System.gc()
    return materialized


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether a materialized table has few enough rows to broadcast one 8-byte key column."""
    return keys.count() <= int(
        keys.sparkSession.conf.get(
            BROADCAST_KEY_LIMIT_CONF, str(DEFAULT_BROADCAST_KEY_LIMIT)
        )
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Prepare an 8-byte key column for a semi or anti join: broadcast if within the limit, otherwise deduplicate."""
    keys = stored(keys)
    return broadcast(keys) if can_broadcast_keys(keys) else keys.distinct()


def only(df: DataFrame, included_ids: DataFrame, join_key: str = "doc_id") -> DataFrame:
    """Return the rows whose id is in ``included_ids`` (semi join), preserving the input columns."""
    return _filter_by_id(df, included_ids, join_key, "semi")


def without(
    df: DataFrame, excluded_ids: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose id is non-null and not in ``excluded_ids`` (anti join), preserving the input columns."""
    return _filter_by_id(
        df.where(col(join_key).isNotNull()), excluded_ids, join_key, "anti"
    )


def _filter_by_id(
    df: DataFrame, filter_ids: DataFrame, join_key: str, how: str
) -> DataFrame:
    ids = broadcast_if_small(filter_ids.select(join_key)).alias("listed")
    return df.alias("given").join(
        ids, col(f"given.{join_key}") == col(f"listed.{join_key}"), how
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text for each ``doc_id``, breaking ties by lexicographically smallest text."""
    packed = docs.select("doc_id", struct("*").alias("row"))
    window = Window.partitionBy("doc_id").orderBy(length("row.text").desc(), "row.text")
    deduplicated = packed.withColumn("place", row_number().over(window)).where(
        "place = 1"
    )
    # Select the top-level doc_id so a downstream join on it can reuse this shuffle.
    return deduplicated.select(
        *(
            name if name == "doc_id" else col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def deduplicate_repeated_ids(docs: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_by_id``, but shuffle only rows with duplicate ids. Assumes non-null ids."""
    duplicate_ids = materialize(docs.groupBy("doc_id").count().where("count > 1"))
    if duplicate_ids.isEmpty():
        return docs
    return without(docs, duplicate_ids).union(
        materialize(deduplicate_by_id(only(docs, duplicate_ids)))
    )


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample up to ``limit`` rows by lowest seeded hash. The result is independent of partitioning."""
    scale = 2**53
    normalized_hash = pmod(xxhash64(lit(seed), *df.columns), lit(scale)) / scale
    # Pre-filter to keep the final merge small regardless of the number of partitions.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.where(normalized_hash < fraction).orderBy(normalized_hash).limit(limit)
