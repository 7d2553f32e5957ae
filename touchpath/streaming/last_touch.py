"""Streaming last-touch attribution, with corrections for late-arriving sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from touchpath.models import attribution
from touchpath.models.activity import DEDUP_KEY, IS_SESSION, distinct_activities
from touchpath.models.journeys import CAMPAIGN, Journeys
from touchpath.models.staging import stage_events
from touchpath.operators.skew import salted_join
from touchpath.sinks.layout import by_period
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.scratch import materialize_if_expensive
from touchpath.streaming.sink import build_idempotent_writer, upsert_earliest_events

LAST_TOUCH_TABLE = "live.last_touch"
HISTORY_TABLE = "live.last_touch_history"


def track_last_touch(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each conversion's last touch. Streaming state deduplicates each activity to its earliest event."""
    events = stage_events(raw).where("user_pseudo_id is not null")
    return build_idempotent_writer(
        distinct_activities(events, through="campaign"),
        warehouse,
        LAST_TOUCH_TABLE,
        _merge_batch,
    )


def _merge_batch(change: Transaction, batch: DataFrame) -> None:
    upserted = upsert_earliest_events(change, HISTORY_TABLE, batch)
    affected_activities = (
        _get_activities_to_recompute(change, upserted)
        if HISTORY_TABLE in change.warehouse
        else upserted
    )
    # Session starts only move earlier, so an attributed conversion always has a last touch and no deletes are needed.
    attributed = attribution.last_touch(Journeys.from_activities(affected_activities))
    change.upsert(
        LAST_TOUCH_TABLE,
        attributed,
        ["conversion_id", "conversion_at"],
        by_period(attributed.sparkSession, "conversion_at"),
    )


def _get_activities_to_recompute(change: Transaction, upserted: DataFrame) -> DataFrame:
    """Return each affected customer's activities from their earliest change onward, plus the preceding session."""
    earliest_changes = materialize_if_expensive(
        upserted.groupBy("customer").agg(F.min("ts").alias("since"))
    )
    history = change.read(HISTORY_TABLE, matching=earliest_changes.select("customer"))
    candidates = salted_join(history, earliest_changes, ["customer"]).where(
        f"ts >= since or {IS_SESSION}"
    )
    # Each recent activity has its own group key. Older sessions share a null key, so only the latest is kept.
    group_key = when(col("ts") >= col("since"), struct(*DEDUP_KEY))
    latest = F.max(struct("ts", "session_uid", "activity", *CAMPAIGN)).alias("latest")
    return (
        candidates.groupBy("customer", group_key)
        .agg(latest)
        .select("customer", "latest.*")
    )
