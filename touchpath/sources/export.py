"""Read the raw event export, stored as a single table or as one directory per date shard."""

from __future__ import annotations

from typing import NewType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, regexp_replace, unix_micros
from pyspark.sql.types import StructType

from touchpath.sources.files import Folder
from touchpath.sources.schemas import DELIVERY_SCHEMA, EVENT_SCHEMA, struct_schema
from touchpath.sources.tables import create_literal_df, table_location

SHARD_PREFIX = "events_"
INTRADAY_PREFIX = "intraday_"

# A shard date in yyyyMMdd format.
ShardDay = NewType("ShardDay", str)


def shard_day() -> Column:
    """Return the ``yyyyMMdd`` date of an event's shard, whether daily or intraday."""
    return regexp_replace("shard", f"^{INTRADAY_PREFIX}", "")


def is_intraday() -> Column:
    """Return whether an event comes from a provisional intraday shard."""
    return col("shard").startswith(INTRADAY_PREFIX)


def in_shard_days(first_day: str, last_day: str) -> Column:
    """Build a predicate for an inclusive range of shard dates that can be pushed down to the Parquet scan."""
    daily_in_range = ~is_intraday() & col("shard").between(first_day, last_day)
    return daily_in_range | col("shard").between(
        INTRADAY_PREFIX + first_day, INTRADAY_PREFIX + last_day
    )


def arrival_delay() -> Column:
    """Return the delay between a raw event's timestamp and its load time, in microseconds."""
    return unix_micros("loaded_at") - col("event_timestamp")


def _shard_names(spark: SparkSession, location: str) -> list[str]:
    return [
        name.removeprefix(SHARD_PREFIX)
        for name in Folder(spark, location).names(f"{SHARD_PREFIX}*[0-9]")
    ]


def export_location(spark: SparkSession, data_dir: str) -> str:
    """Return ``data_dir`` if it contains shard directories, otherwise the path of its ``web_events`` table."""
    return (
        data_dir
        if _shard_names(spark, data_dir)
        else table_location(data_dir, "web_events")
    )


def read_export(
    spark: SparkSession,
    location: str,
    event_schema: StructType = EVENT_SCHEMA,
    days: tuple[str, str] | None = None,
    intraday: bool = True,
    file_format: str = "parquet",
) -> DataFrame:
    """Read raw events with ``event_schema`` from all shards, or from those in the inclusive ``days`` range.

    ``location`` is either a table with ``shard`` and ``loaded_at`` columns, or the parent of
    ``events_yyyyMMdd`` and ``events_intraday_yyyyMMdd`` directories. In the latter case the two columns
    come from the directory name and file modification time, and excluded shards are never opened.
    """
    schema = struct_schema(event_schema, DELIVERY_SCHEMA)
    shards = _shard_names(spark, location)
    if not shards:
        events = spark.read.load(location, file_format, schema)
        events = events if days is None else events.where(in_shard_days(*days))
        return events if intraday else events.where(~is_intraday())

    def should_read(shard: str) -> bool:
        day = shard.removeprefix(INTRADAY_PREFIX)
        return (intraday or day == shard) and (
            days is None or days[0] <= day <= days[1]
        )

    paths = [
        f"{location.rstrip('/')}/{SHARD_PREFIX}{shard}"
        for shard in shards
        if should_read(shard)
    ]
    if not paths:
        return create_literal_df(spark, [], schema)
    shard = regexp_extract("_metadata.file_path", f"/{SHARD_PREFIX}([^/]+)/[^/]+$", 1)
    loaded_at = col("_metadata.file_modification_time")
    return spark.read.load(paths, file_format, event_schema).withColumns(
        {"shard": shard, "loaded_at": loaded_at}
    )
