"""Flag abandoned forms as starts arrive, and retract the flags when matching submits arrive.

Events are grouped into time buckets as wide as the timeout (``patience``). A start is completed if and
only if the last submit in its bucket is at or after it, or the first submit in the next bucket is within
the timeout. Storing these two timestamps per visitor, form and bucket avoids joining to individual submits.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from touchpath.functions.times import to_micros, micros_between, time_bucket
from touchpath.models.staging import stage_events
from touchpath.operators.skew import null_safe_join, salted_join
from touchpath.sinks.layout import by_period
from touchpath.sinks.warehouse import Transaction, Warehouse
from touchpath.sources.scratch import materialize, materialize_if_expensive
from touchpath.streaming.sink import upsert_aggregates, build_idempotent_writer

ABANDONED_FORMS_TABLE = "live.abandoned_forms"
SUBMITS_TABLE = "live.form_submit_times"
FORM_EVENTS = ("form_start", "form_submit")
ABANDONMENT_KEY = ("user_pseudo_id", "form_id", "started_at")
DEFAULT_ABANDONMENT_TIMEOUT = timedelta(minutes=30)

_BUCKET_KEY = ["user_pseudo_id", "form_id", "bucket"]


def track_flags(
    raw: DataFrame,
    warehouse: Warehouse,
    patience: timedelta = DEFAULT_ABANDONMENT_TIMEOUT,
) -> DataStreamWriter:
    """Build a stream writer that flags form starts with no matching submit within the ``patience`` timeout."""
    events = stage_events(raw).where(
        col("event_name").isin(*FORM_EVENTS) & col("user_pseudo_id").isNotNull()
    )
    return build_idempotent_writer(
        events,
        warehouse,
        ABANDONED_FORMS_TABLE,
        partial(_merge_batch, patience=patience),
    )


def _bucket_form_events(events: DataFrame, patience: timedelta) -> DataFrame:
    """Return one row per distinct start, plus one with a null ``started_at`` per bucket affected by submits."""
    bucketed = events.withColumn(
        "own", time_bucket("event_timestamp", patience)
    ).selectExpr(
        "*",
        f"event_name = '{FORM_EVENTS[0]}' as is_start",
        f"explode(if(event_name = '{FORM_EVENTS[0]}', array(own), array(own, own - 1))) as bucket",
    )
    return bucketed.groupBy(
        *_BUCKET_KEY, expr("if(is_start, event_timestamp, null) as started_at")
    ).agg(
        expr(
            "max(if(not is_start and bucket = own, event_timestamp, null)) as last_submit"
        ),
        expr("min(if(bucket < own, event_timestamp, null)) as next_submit"),
    )


def _merge_batch(change: Transaction, batch: DataFrame, patience: timedelta) -> None:
    warehouse = change.warehouse
    incoming = materialize(_bucket_form_events(batch, patience), warehouse.spark)
    partitioning = by_period(
        warehouse.spark, "bucket", in_micros=f"{{}} * {to_micros(patience)}L"
    )
    agg_exprs = {"last_submit": "max(last_submit)", "next_submit": "min(next_submit)"}
    upsert_aggregates(
        change,
        SUBMITS_TABLE,
        incoming.where("started_at is null"),
        _BUCKET_KEY,
        agg_exprs,
        partitioning,
    )

    batch_keys = materialize_if_expensive(incoming.select(*_BUCKET_KEY).distinct())
    starts = incoming.where("started_at is not null").selectExpr(
        *ABANDONMENT_KEY, "bucket", "false as flagged"
    )
    if ABANDONED_FORMS_TABLE in warehouse:
        starts = starts.union(
            warehouse.read(ABANDONED_FORMS_TABLE, matching=batch_keys).withColumn(
                "flagged", lit(True)
            )
        )
    joined = salted_join(
        starts,
        change.read(SUBMITS_TABLE, matching=batch_keys),
        _BUCKET_KEY,
        "left",
        join=null_safe_join,
    )
    within_timeout = micros_between("started_at", "next_submit") <= to_micros(patience)
    is_completed = coalesce(
        (col("last_submit") >= col("started_at")) | within_timeout, lit(False)
    )
    flag_updates = joined.where(col("flagged") == is_completed).select(
        *ABANDONMENT_KEY, "bucket", is_completed.alias("gone")
    )
    change.upsert(
        ABANDONED_FORMS_TABLE,
        flag_updates,
        [*ABANDONMENT_KEY, "bucket"],
        partitioning,
        deleted="gone",
    )
