"""Live tables aggregated from raw events.

Each function takes a streaming DataFrame and returns an unstarted writer. Events are deduplicated in
streaming state, and each micro-batch is then merged into the affected partitions of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from touchpath.functions.times import HOUR, bucket_start
from touchpath.models.activity import (
    ACTIVITY_ID,
    FORM_SUBMITTED,
    SESSION_STARTED,
    distinct_activities,
)
from touchpath.models.journeys import CAMPAIGN, CHANNEL
from touchpath.models.staging import stage_events
from touchpath.sinks.layout import by_key, by_period
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.streaming.sink import (
    upsert_aggregates,
    build_idempotent_writer,
    upsert_earliest_events,
)
from touchpath.streaming.state import deduplicate_stream, aggregate_running_totals

ACTIVITIES_TABLE = "live.activities"
HOURLY_COUNTS_TABLE = "live.channel_hourly"
PROFILES_TABLE = "live.visitor_profiles"

ACTIVITY_COLUMNS = (
    "activity",
    "activity_id",
    "ts",
    "customer",
    "link",
    "session_uid",
    *CAMPAIGN,
)

# SQL for merging partial profiles. latest_source is the most recent non-null source; ties go to the smallest value.
_PROFILE_MERGE_EXPRS = {
    "first_seen_at": "min(first_seen_at)",
    "last_seen_at": "max(last_seen_at)",
    "num_sessions": "sum(num_sessions)",
    "total_conversions": "sum(total_conversions)",
    "latest_source": "min(struct(source_at is null, -unix_micros(source_at), latest_source)).latest_source",
    "source_at": "max(source_at)",
}
_PROFILE_COUNTS = {"num_sessions": SESSION_STARTED, "total_conversions": FORM_SUBMITTED}
PROFILE_COLUMNS = (
    "anon_id",
    *(name for name in _PROFILE_MERGE_EXPRS if name != "source_at"),
)

_IS_START = f"event_name = '{SESSION_STARTED.event_name}'"
_IS_SUBMIT = f"event_name = '{FORM_SUBMITTED.event_name}'"


def track_activities(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the earliest event per session and conversion, replacing the whole stored row, including its ID."""
    activities = distinct_activities(stage_events(raw), through="link").withColumn(
        "activity_id", expr(ACTIVITY_ID)
    )
    return build_idempotent_writer(
        activities,
        warehouse,
        ACTIVITIES_TABLE,
        lambda txn, batch: upsert_earliest_events(txn, ACTIVITIES_TABLE, batch),
    )


def count_hourly(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain counts of distinct session starts and form submits per UTC hour and channel."""
    events = stage_events(raw).where(f"{_IS_START} or {_IS_SUBMIT}")
    deduplicated = deduplicate_stream(
        events.select("event_name", "session_uid", "event_timestamp", *CHANNEL)
    )
    count_conditions = {"session_starts": _IS_START, "form_submits": _IS_SUBMIT}

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        indicator_cols = (
            expr(f"int({condition}) as {name}")
            for name, condition in count_conditions.items()
        )
        partial_counts = batch.select(
            bucket_start("event_timestamp", HOUR).alias("hour_start"),
            *CHANNEL,
            *indicator_cols,
        )
        merge_exprs = {name: f"sum({name})" for name in count_conditions}
        partitioning = by_period(warehouse.spark, "hour_start")
        upsert_aggregates(
            txn,
            HOURLY_COUNTS_TABLE,
            partial_counts,
            ["hour_start", *CHANNEL],
            merge_exprs,
            partitioning,
        )

    return build_idempotent_writer(
        deduplicated, warehouse, HOURLY_COUNTS_TABLE, merge_batch
    )


def track_profiles(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each visitor's first and last seen times, session and conversion counts, and latest source.

    The state holds one fixed-size row per session and per conversion, so each is counted once and
    a high-volume visitor is distributed across all tasks instead of causing skew.
    """
    events = stage_events(raw).where("user_pseudo_id is not null")
    partial_profiles = events.selectExpr(
        "user_pseudo_id as anon_id",
        f"if({_IS_START} or {_IS_SUBMIT}, session_uid, null) as session_uid",
        "event_name",
        f"if({_IS_SUBMIT}, event_timestamp, null) as instant",
        "event_timestamp as first_seen_at",
        "event_timestamp as last_seen_at",
        "source as latest_source",
        "if(source is null, null, event_timestamp) as source_at",
    )
    min_max_exprs = [
        expr(f"{sql} as {name}")
        for name, sql in _PROFILE_MERGE_EXPRS.items()
        if name not in _PROFILE_COUNTS
    ]
    count_exprs = {
        name: expr(f"int(is_new and event_name = '{activity.event_name}')")
        for name, activity in _PROFILE_COUNTS.items()
    }
    profile_updates = aggregate_running_totals(
        partial_profiles,
        ["anon_id", "session_uid", "event_name", "instant"],
        *min_max_exprs,
    ).withColumns(count_exprs)

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        upsert_aggregates(
            txn,
            PROFILES_TABLE,
            batch,
            ["anon_id"],
            _PROFILE_MERGE_EXPRS,
            by_key(warehouse.spark, "anon_id"),
        )

    return build_idempotent_writer(
        profile_updates, warehouse, PROFILES_TABLE, merge_batch
    )
