"""Gap-based sessionization, where visits are extended or merged as events arrive.

Spark's built-in session windows would require a watermark, which drops late events, and process all of
a visitor's events in one task. Instead, visits are stored as intervals that each micro-batch is merged into.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from touchpath.functions.times import to_micros, micros_between, time_bucket
from touchpath.models.activity import FORM_SUBMITTED
from touchpath.sinks.layout import by_period
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.schemas import LONG, TEXT, struct_schema
from touchpath.sources.scratch import materialize, materialize_if_expensive
from touchpath.streaming.sink import build_idempotent_writer
from touchpath.streaming.state import deduplicate_stream

VISITS_TABLE = "live.visits"
VISIT_INPUT_SCHEMA = struct_schema(
    user_pseudo_id=TEXT, event_name=TEXT, event_timestamp=LONG
)
VISIT_COLUMNS = ("user_pseudo_id", "started_at", "ended_at", "events", "converted")
DEFAULT_GAP = timedelta(minutes=30)


def track_visits(
    raw: DataFrame, warehouse: Warehouse, gap: timedelta = DEFAULT_GAP
) -> DataStreamWriter:
    """Sessionize each visitor's deduplicated events into visits, splitting on inactivity longer than ``gap``."""
    events = deduplicate_stream(
        raw.where("user_pseudo_id is not null").select(*VISIT_INPUT_SCHEMA.names)
    )
    return build_idempotent_writer(
        events, warehouse, VISITS_TABLE, partial(_merge_batch, gap=gap)
    )


def _merge_batch(change: Transaction, batch: DataFrame, gap: timedelta) -> None:
    events = batch.withColumn("ts", timestamp_micros("event_timestamp"))
    # Events in the same gap-sized time bucket always belong to one visit, so pre-aggregate them.
    bucketed = events.groupBy(
        "user_pseudo_id", time_bucket("ts", gap).alias("bucket")
    ).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        count("*").alias("events"),
        F.max(col("event_name") == FORM_SUBMITTED.event_name).alias("converted"),
    )
    incoming = materialize(bucketed.drop("bucket"), change.warehouse.spark)
    affected_visits = incoming.limit(0)
    if VISITS_TABLE in change.warehouse:
        lookback_start = timestamp_micros(
            unix_micros(F.min("started_at")) - to_micros(gap)
        ).alias("reach")
        lookback_bounds = materialize_if_expensive(
            incoming.groupBy("user_pseudo_id").agg(lookback_start)
        )
        recent_visits = change.read(
            VISITS_TABLE, since=lookback_bounds.selectExpr("reach as ended_at")
        )
        affected_visits = materialize(
            recent_visits.join(lookback_bounds, "user_pseudo_id")
            .where("ended_at >= reach")
            .drop("reach")
        )
    visits = _merge_partial_visits(incoming.unionByName(affected_visits), gap)
    keys_to_replace = affected_visits.select("user_pseudo_id", "ended_at")
    change.replace_rows(
        VISITS_TABLE,
        keys_to_replace,
        visits,
        by_period(change.warehouse.spark, "ended_at"),
    )


def _merge_partial_visits(partial_visits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial visits that overlap or are at most ``gap`` apart.

    A visitor has at most two partial visits per time bucket, so window partition size is bounded by
    the time range rather than the number of events.
    """
    visitor_window = Window.partitionBy("user_pseudo_id").orderBy("started_at")
    with_previous_end = partial_visits.withColumn(
        "reached",
        F.max("ended_at").over(
            visitor_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    visit_index = count_if(
        micros_between("reached", "started_at") > to_micros(gap)
    ).over(visitor_window)
    agg_funcs = {
        "started_at": F.min,
        "ended_at": F.max,
        "events": F.sum,
        "converted": F.max,
    }
    visits = with_previous_end.withColumn("visit", visit_index).groupBy(
        "user_pseudo_id", "visit"
    )
    return visits.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    ).drop("visit")
