"""Load and backfill date-partitioned tables, and replace provisional intraday shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from touchpath.functions.event_params import param
from touchpath.functions.times import parse_compact_date
from touchpath.models.staging import stage_events
from touchpath.sinks.layout import Partitioning
from touchpath.sinks.warehouse import Warehouse
from touchpath.sources.export import in_shard_days, is_intraday, shard_day
from touchpath.sources.json_lines import (
    LINE_KEY,
    LOADED,
    loaded_events,
    parse_lines,
    rejected_lines,
)
from touchpath.sources.scratch import materialize, scratch_scope

EXPORT_EVENTS = "export.events"
QUARANTINED_LINES = "quarantine.export_lines"
DAILY_STAGING = "staging.events_by_day"
EVENT_STORE = "export.events_by_day"
SHARD_LEDGER = "export.delivered_shards"

SHARD_DAY_PARTITIONING = Partitioning("shard_day")


def load_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append new JSON lines as typed events partitioned by date, and quarantine invalid lines.

    Lines whose file and ID are already in either table are skipped before parsing.
    """
    with scratch_scope(warehouse.spark), warehouse.change() as txn:
        if EXPORT_EVENTS in warehouse:
            line_keys = lines.select(*LINE_KEY)
            loaded_keys, quarantined_keys = (
                warehouse.read(table, line_keys).select(*LINE_KEY)
                for table in (EXPORT_EVENTS, QUARANTINED_LINES)
            )
            # Materialize the keys so Spark knows their size. They usually fit a broadcast, which avoids shuffling the text.
            lines = lines.join(
                materialize(loaded_keys.union(quarantined_keys)), LINE_KEY, "left_anti"
            )
        parsed = parse_lines(lines)
        txn.append(EXPORT_EVENTS, loaded_events(parsed), Partitioning("event_date"))
        txn.append(QUARANTINED_LINES, rejected_lines(parsed))


def load_report(warehouse: Warehouse) -> DataFrame:
    """Return the load status of each line, read from the events and quarantine tables."""
    loaded = warehouse.read(EXPORT_EVENTS).selectExpr(
        "line_id",
        f"'{LOADED}' as status",
        f"{parse_compact_date('event_date')} as event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "bigint(nvl(array_size(event_params), 0)) as param_count",
        f"{param('ga_session_id', 'int_value')} as ga_session_id",
    )
    quarantined = warehouse.read(QUARANTINED_LINES).select("line_id", "status")
    return loaded.unionByName(quarantined, allowMissingColumns=True)


def _stage_with_shard_day(raw: DataFrame) -> DataFrame:
    return stage_events(raw.withColumn("shard_day", shard_day()), keep=["shard_day"])


def write_staging(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the staging table with the given events, partitioned by shard day."""
    with warehouse.change() as txn:
        txn.replace(DAILY_STAGING, _stage_with_shard_day(raw), SHARD_DAY_PARTITIONING)


def backfill(
    warehouse: Warehouse, raw: DataFrame, first_day: str, last_day: str
) -> None:
    """Restage the partitions from ``first_day`` to ``last_day`` inclusive. Files in other partitions are not modified."""
    staged = _stage_with_shard_day(raw.where(in_shard_days(first_day, last_day)))
    with warehouse.change() as txn:
        txn.replace_partitions(
            DAILY_STAGING,
            staged,
            SHARD_DAY_PARTITIONING,
            lambda day: first_day <= day <= last_day,
        )


def _read_by_day(warehouse: Warehouse, table: str) -> DataFrame:
    # Spark reads an empty partition value back as null. Shard names are never null, so restore the empty string.
    return warehouse.read(table).fillna("", "shard_day")


def staging_volumes(warehouse: Warehouse) -> DataFrame:
    """Count events and distinct visitors per shard day and event name in the staging table."""
    metrics = count("*").alias("events"), countDistinct("user_pseudo_id").alias(
        "visitors"
    )
    return (
        _read_by_day(warehouse, DAILY_STAGING)
        .groupBy("shard_day", "event_name")
        .agg(*metrics)
    )


def merge_shards(warehouse: Warehouse, raw: DataFrame) -> None:
    """Merge complete shards into the event store, which holds one version of each day.

    A daily shard overwrites its partition. An intraday shard does so only until the daily shard arrives,
    so the merge is idempotent and independent of delivery order.
    """
    events = raw.withColumn("shard_day", shard_day())
    shard_counts = events.groupBy("shard", "shard_day").agg(
        count("*").alias("row_count")
    )
    if SHARD_LEDGER in warehouse:
        shard_counts = shard_counts.unionByName(
            warehouse.read(SHARD_LEDGER).join(shard_counts, "shard", "left_anti")
        )
    with warehouse.change() as txn:
        txn.replace(SHARD_LEDGER, shard_counts)
        finalized_days = (
            txn.read(SHARD_LEDGER)
            .where(~is_intraday())
            .selectExpr("shard_day as final_day")
        )
        is_superseded = (col("shard_day") == col("final_day")) & is_intraday()
        current_events = events.join(finalized_days, is_superseded, "left_anti")
        txn.replace_partitions(EVENT_STORE, current_events, SHARD_DAY_PARTITIONING)


def store_report(warehouse: Warehouse) -> DataFrame:
    """Summarize the event store by day: provisional status and counts of rows, superseded rows and visitors."""
    daily_stats = (
        _read_by_day(warehouse, EVENT_STORE)
        .groupBy("shard_day")
        .agg(
            F.max(is_intraday()).alias("provisional"),
            count("*").alias("rows_kept"),
            countDistinct("user_pseudo_id").alias("visitors"),
        )
    )
    delivered_counts = (
        warehouse.read(SHARD_LEDGER)
        .groupBy("shard_day")
        .agg(F.sum("row_count").alias("delivered"))
    )
    return daily_stats.join(delivered_counts, "shard_day").selectExpr(
        "shard_day",
        "provisional",
        "rows_kept",
        "delivered - rows_kept as rows_dropped",
        "visitors",
    )
