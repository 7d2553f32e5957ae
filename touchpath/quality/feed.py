"""Validation of the activity feed from external systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from touchpath.functions.json_text import is_json_object
from touchpath.sources.schemas import ACTIVITY_FEED_SCHEMA

# Activity types accepted from the email, sales, billing and support systems.
FEED_ACTIVITIES = (
    "email_opened",
    "email_clicked",
    "webinar_attended",
    "demo_booked",
    "trial_started",
    "deal_won",
    "invoice_paid",
    "refund_issued",
    "ticket_opened",
)

OK = "ok"


def validate(
    feed: DataFrame, allowed_activities: Sequence[str] = FEED_ACTIVITIES
) -> DataFrame:
    """Deduplicate the feed, adding a ``copies`` count and a ``status``: ok, or the first validation error."""
    features = col("feature_json")
    status = (
        when(col("ts").isNull(), "no_ts")
        .when(col("activity").isNull(), "no_activity")
        .when(~col("activity").isin(*allowed_activities), "unknown_activity")
        .when(features.isNotNull() & ~is_json_object(features), "bad_features")
        .otherwise(OK)
    )
    return (
        feed.groupBy(*ACTIVITY_FEED_SCHEMA.names)
        .agg(count("*").alias("copies"))
        .withColumn("status", status)
    )
