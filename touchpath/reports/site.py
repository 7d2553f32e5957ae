"""Site and audience reports: pages, forms, devices, countries and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    expr,
    grouping_id,
    regexp_extract,
    trunc,
    try_divide,
)

from touchpath.functions.times import utc_date
from touchpath.models.activity import SESSION_STARTED, distinct_activities
from touchpath.models.attribution import session_credit
from touchpath.models.journeys import Journeys
from touchpath.operators.ranking import with_rank
from touchpath.operators.timeline import Timeline, overall
from touchpath.reports.breakdown import (
    credited_sessions,
    aggregate_by_customer,
    sum_columns,
)
from touchpath.sources.scratch import materialize_if_expensive

FUNNEL_EVENTS = ("form_start", "form_submit", "generated_lead")


def by_device_and_country(events: DataFrame) -> DataFrame:
    """Aggregate sessions, position-based credit and converters by device and country, with subtotals and a total."""
    dimensions = ["device_category", "country"]
    journeys = Journeys.from_events(
        events, through="ts", **{name: f"min({name})" for name in dimensions}
    )
    customer_totals = aggregate_by_customer(
        credited_sessions(journeys.identified()), dimensions
    )
    levels = expr("array('both', 'device', 'country', 'total')")
    cube = customer_totals.cube(*dimensions).agg(
        levels[grouping_id().cast("int")].alias("level"),
        *sum_columns("sessions"),
        F.sum("position_based_conversions").alias("credit"),
        expr(
            "count(distinct if(position_based_conversions > 0, customer, null)) as converters"
        ),
    )
    return cube.select("level", *dimensions, "sessions", "credit", "converters")


def landing_pages(journeys: Journeys) -> DataFrame:
    """Aggregate sessions, conversions and credit by landing page (the session URL without query or fragment)."""
    credited = session_credit(
        journeys.identified().with_columns(link=regexp_extract("link", "^[^?#]*", 0))
    ).rows
    activities = materialize_if_expensive(
        credited.selectExpr(
            "is_session",
            "session_uid",
            "customer",
            "link as page",
            "first_touch",
            "linear",
        )
    )
    converting_sessions = (
        activities.where("not is_session")
        .selectExpr("session_uid", "true as converted")
        .distinct()
    )
    flagged_sessions = activities.where("is_session").join(
        converting_sessions, "session_uid", "left"
    )
    page_metrics = flagged_sessions.groupBy("page").agg(
        count("*").alias("sessions"),
        countDistinct("customer").alias("visitors"),
        count("converted").alias("converting_sessions"),
        (count("converted") / count("*")).alias("conversion_rate"),
        F.sum("first_touch").alias("first_touch_conversions"),
        F.sum("linear").alias("linear_conversions"),
    )
    return with_rank(page_metrics, "sessions_rank", "sessions", ["page"])


def funnel(events: DataFrame) -> DataFrame:
    """Count the sessions per form that reached each funnel step in order: start, submit and lead."""
    attempt_keys = ["session_uid", "form_id"]
    steps = events.where(
        col("event_name").isin(*FUNNEL_EVENTS) & col("user_pseudo_id").isNotNull()
    )
    timestamp_exprs = [
        f"if(event_name = '{name}', event_timestamp, null) as {name}"
        for name in FUNNEL_EVENTS
    ]
    timeline = Timeline.of(
        steps.selectExpr(*attempt_keys, *timestamp_exprs).distinct(),
        attempt_keys,
        FUNNEL_EVENTS,
    )
    attempts = (
        timeline.running(started_at=overall("min", "form_start"))
        .rows.groupBy(*attempt_keys)
        .agg(
            expr("count(form_start) > 0 as started"),
            expr("count(form_submit) > 0 as any_submit"),
            expr(
                "min(if(form_submit >= started_at, form_submit, null)) as submitted_at"
            ),
            expr("max(generated_lead) as last_lead_at"),
        )
    )
    form_metrics = attempts.groupBy("form_id").agg(
        expr("count_if(started) as started"),
        expr("count(submitted_at) as submitted"),
        expr("count_if(last_lead_at >= submitted_at) as leads"),
        expr(
            "count_if(any_submit and submitted_at is null) as submitted_without_start"
        ),
    )
    return form_metrics.withColumn(
        "completion_rate", try_divide("submitted", "started")
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute weekly customer retention by cohort week and acquisition medium.

    Both windows run over weekly aggregates, so each partition has at most one row per calendar week.
    """
    sessions = distinct_activities(
        events.where("user_pseudo_id is not null"), [SESSION_STARTED], "medium"
    )
    customer_weeks = sessions.groupBy(
        "customer", trunc(utc_date("ts"), "week").alias("week")
    ).agg(expr("min(struct(ts, session_uid, medium)).medium as medium"))
    cohort = expr("min(struct(week as cohort_week, medium))").over(
        Window.partitionBy("customer")
    )
    cohort_activity = customer_weeks.withColumn("cohort", cohort).selectExpr(
        "cohort.*", "int(datediff(week, cohort.cohort_week) div 7) as week_number"
    )
    counts = cohort_activity.groupBy("cohort_week", "medium", "week_number").agg(
        count("*").alias("active_visitors")
    )
    stats = counts.withColumn(
        "cohort_size",
        F.max("active_visitors").over(Window.partitionBy("cohort_week", "medium")),
    )
    return stats.selectExpr(
        *cohort_activity.columns,
        "cohort_size",
        "active_visitors",
        "active_visitors / cohort_size as retention",
    )
