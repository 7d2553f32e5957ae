"""Jobs that enrich each activity of a given type with the same customer's related activities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchpath.datasets.features import unpack_features
from touchpath.models.activity import (
    ACTIVITY_ID,
    CORE_ACTIVITIES,
    FORM_SUBMITTED,
    SESSION_STARTED,
    distinct_activities,
)
from touchpath.models.inputs import staged_events
from touchpath.operators.temporal import (
    AppendSpec,
    Measure,
    TemporalRelation,
    count,
    first,
    largest,
    last,
    smallest,
    temporal_join,
    total,
)
from touchpath.sources.tables import read_table

_COLUMNS = ("activity_id", "activity", "customer", "ts", "revenue_impact")


def _read_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_feed").select(*_COLUMNS).distinct()


def _first_last_measures() -> dict[str, Measure]:
    return {
        "first_id": first("activity_id"),
        "first_at": smallest("ts"),
        "last_id": last("activity_id"),
        "last_at": largest("ts"),
    }


def _invoice_append(
    relation: TemporalRelation, within: timedelta | None = None
) -> AppendSpec:
    amount_col = "revenue_impact"
    measures = {
        "append_count": count(),
        "revenue": total(amount_col),
        "max_revenue": largest(amount_col),
    }
    return AppendSpec("invoice_paid", relation, measures, within)


def feature_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract campaign, plan and seats from the JSON features of each activity in the feed.

    Provides typed columns for analysts. A payload that isn't a single well-formed JSON object is marked
    unreadable, and a missing or invalid feature is null.
    """
    feed = read_table(spark, data_dir, "activity_feed").select(
        "activity_id", "activity", "feature_json"
    )
    return unpack_features(
        feed.distinct(), texts=["campaign", "plan"], integers=["seats"]
    )


def temporal_first_last_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booked demo to the customer's all-time first and last email clicks.

    The clicks may occur before or after the demo, so they show how long the customer has engaged with
    email.
    """
    clicks = AppendSpec("email_clicked", TemporalRelation.EVER, _first_last_measures())
    return temporal_join(_read_activity_feed(spark, data_dir), "demo_booked", [clicks])


def temporal_first_last_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each won deal to the first and last demos the customer booked before it.

    Measures the length of the sales cycle. Demos with the same timestamp as the deal are excluded.
    """
    demos = AppendSpec("demo_booked", TemporalRelation.BEFORE, _first_last_measures())
    return temporal_join(_read_activity_feed(spark, data_dir), "deal_won", [demos])


def temporal_first_last_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each email click to the first and last demos the customer booked after it.

    Shows whether and how soon clicks lead to demos. Demos with the same timestamp as the click are excluded.
    """
    demos = AppendSpec("demo_booked", TemporalRelation.AFTER, _first_last_measures())
    return temporal_join(_read_activity_feed(spark, data_dir), "email_clicked", [demos])


def temporal_first_last_in_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each email open to the first and last clicks between it and the customer's next open.

    Each click is attributed to at most one open. A click with the same timestamp as the next open is
    attributed to the earlier one.
    """
    clicks = AppendSpec(
        "email_clicked", TemporalRelation.IN_BETWEEN, _first_last_measures()
    )
    return temporal_join(_read_activity_feed(spark, data_dir), "email_opened", [clicks])


def temporal_aggregate_all_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trial, aggregate the count and value of all invoices the customer has paid.

    Relates trials to lifetime value. An invoice with a null amount is counted but adds no revenue.
    """
    return temporal_join(
        _read_activity_feed(spark, data_dir),
        "trial_started",
        [_invoice_append(TemporalRelation.EVER)],
    )


def temporal_aggregate_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each support ticket, aggregate the invoices the customer paid before opening it.

    Shows support the customer's value at that time. Invoices with the same timestamp as the ticket
    are excluded.
    """
    return temporal_join(
        _read_activity_feed(spark, data_dir),
        "ticket_opened",
        [_invoice_append(TemporalRelation.BEFORE)],
    )


def temporal_aggregate_after(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """For each email click, aggregate the invoices the customer paid in a fixed window after it.

    The fixed length makes old and new clicks comparable. The window starts at the click (exclusive) and ends
    ``within`` later (inclusive). One invoice may count toward multiple clicks.
    """
    return temporal_join(
        _read_activity_feed(spark, data_dir),
        "email_clicked",
        [_invoice_append(TemporalRelation.AFTER, within)],
    )


def temporal_aggregate_in_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each booked demo, aggregate the invoices the customer paid between it and the next demo.

    Each invoice counts toward at most one demo. The last demo includes all later invoices.
    """
    return temporal_join(
        _read_activity_feed(spark, data_dir),
        "demo_booked",
        [_invoice_append(TemporalRelation.IN_BETWEEN)],
    )


def temporal_dataset(
    spark: SparkSession,
    data_dir: str,
    primary: str = FORM_SUBMITTED.activity,
    appends: Sequence[AppendSpec] | None = None,
) -> DataFrame:
    """Build one wide row per conversion from the related web, email, sales and billing activities.

    This is the base table for analyzing what precedes and follows a conversion. Any ``primary``
    activity and any ``appends`` are supported; appends add columns, never rows.
    """
    appends = appends or [
        AppendSpec(
            SESSION_STARTED.activity,
            TemporalRelation.BEFORE,
            {"sessions_before": count()},
        ),
        AppendSpec(
            "webinar_attended",
            TemporalRelation.BEFORE,
            {"first_webinar_at": smallest("ts")},
        ),
        AppendSpec(
            "email_opened", TemporalRelation.BEFORE, {"last_email_at": largest("ts")}
        ),
        AppendSpec(
            "demo_booked", TemporalRelation.AFTER, {"next_demo_at": smallest("ts")}
        ),
        AppendSpec(
            "invoice_paid",
            TemporalRelation.AFTER,
            {"revenue_after": total("revenue_impact")},
        ),
    ]
    web_activities = distinct_activities(
        staged_events(spark, data_dir), through="ts"
    ).selectExpr(
        f"{ACTIVITY_ID} as activity_id",
        "activity",
        "customer",
        "ts",
        "double(null) as revenue_impact",
    )
    feed_activities = _read_activity_feed(spark, data_dir).where(
        ~col("activity").isin(*CORE_ACTIVITIES)
    )
    dataset = temporal_join(
        web_activities.unionByName(feed_activities), primary, appends
    )
    return dataset.withColumnsRenamed(
        {"activity_id": "conversion_id", "ts": "conversion_at"}
    )
