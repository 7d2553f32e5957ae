"""Channel reports: trends, roles in customer journeys and attributed revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    countDistinct,
    expr,
    sort_array,
    try_divide,
    unix_date,
)

from touchpath.functions.times import utc_date
from touchpath.models.activity import SESSION_STARTED, distinct_activities
from touchpath.models.attribution import NO_MEDIUM, STANDARD_MODELS
from touchpath.models.journeys import CHANNEL, IS_ATTRIBUTED, Journeys
from touchpath.operators.skew import salted_join
from touchpath.operators.timeline import earlier, later
from touchpath.reports.breakdown import (
    CREDIT_COLUMNS,
    credited_touches,
    aggregate_by_customer,
    sum_columns,
)
from touchpath.sources.scratch import materialize

PATH_SEPARATOR = " > "


def daily_trend(journeys: Journeys) -> DataFrame:
    """Return each channel's sessions per UTC day and its linear credit by conversion date.

    A day's conversions give equal credit to each of the customer's sessions on earlier days. The join therefore
    uses daily aggregates instead of individual conversions and sessions, limiting fan-out to one row per date.
    """
    timeline = journeys.timeline.with_columns(
        day=utc_date("ts"), owed=f"if({IS_ATTRIBUTED}, 1d / step, null)"
    )
    activities = timeline.running(["day"], same_day=later("sum", "owed")).rows
    channel_cols = [
        expr(f"if(is_session, {field}, null) as {field}") for field in CHANNEL
    ]
    customer_days = materialize(
        activities.groupBy(
            expr(journeys.converter), "day", "is_session", *channel_cols
        ).agg(count("*").alias("sessions"), *sum_columns("owed", "same_day"))
    )
    daily_sessions = customer_days.where("is_session").drop("owed")
    daily_credit = customer_days.where("owed is not null").selectExpr(
        "customer", "day as conversion_day", "owed"
    )
    joined = salted_join(
        daily_sessions.where("customer is not null"), daily_credit, ["customer"]
    )
    prior_day_credit = joined.where("day < conversion_day").selectExpr(
        "conversion_day as day",
        *CHANNEL,
        "0L as sessions",
        "sessions * owed as linear_conversions",
    )
    same_day_credit = daily_sessions.selectExpr(
        "day", *CHANNEL, "sessions", "nvl(same_day, 0) as linear_conversions"
    )
    metrics = ("sessions", "linear_conversions")
    daily_totals = (
        same_day_credit.unionByName(prior_day_credit)
        .groupBy("day", *CHANNEL)
        .agg(*sum_columns(*metrics))
    )
    # Window partitions are small, since each channel now has one row per date.
    rolling_window = (
        Window.partitionBy(*CHANNEL).orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_totals.withColumns(
        {f"{metric}_7d": F.sum(metric).over(rolling_window) for metric in metrics}
    )


def channel_roles(journeys: Journeys) -> DataFrame:
    """Count each channel's first-touch, assisted, last-touch and single-channel conversions.

    A channel assists every conversion for which its earliest session is a touch other than the last.
    Later sessions add no further assists, so the count per customer is the maximum over sessions.
    """
    timeline = journeys.converting().timeline.with_columns(
        channel="if(is_session, struct(source, medium), null)"
    )
    timeline = timeline.running(
        lowest=earlier("min", "channel"), highest=earlier("max", "channel")
    )
    touches = credited_touches(Journeys(timeline))
    roles = touches.groupBy("customer", *CHANNEL).agg(
        expr("sum(if(step = 1, conversions_touched, 0)) as opened"),
        expr("max(conversions_touched - conversions_closed) as assisted"),
        expr("sum(conversions_closed) as closed"),
        expr(
            "sum(if(least(lowest, channel) = greatest(highest, channel), conversions_closed, 0)) as alone"
        ),
    )
    totals = roles.groupBy(*CHANNEL).agg(
        *sum_columns("opened", "assisted", "closed", "alone")
    )
    return totals.withColumn("assist_ratio", try_divide("assisted", "closed"))


def medium_paths(journeys: Journeys, max_touches: int) -> DataFrame:
    """Return the frequency of each sequence of mediums over the last ``max_touches`` touches of a conversion."""
    paths = journeys.paths()
    last_touches = paths.touches(last=max_touches)
    # The collected list is bounded by ``max_touches``.
    sorted_touches = sort_array(
        collect_list(expr(f"struct(step, nvl(medium, '{NO_MEDIUM}') as medium)"))
    )
    conversion_paths = last_touches.groupBy("conversion_id", "customer", "touches").agg(
        array_join(sorted_touches["medium"], PATH_SEPARATOR).alias("path")
    )
    path_counts = conversion_paths.groupBy("path").agg(
        count("*").alias("conversions"),
        countDistinct("customer").alias("converters"),
        avg("touches").alias("avg_touches"),
    )
    attributed_count = paths.conversions.select(count("*")).scalar()
    return path_counts.withColumn("share", col("conversions") / attributed_count)


def revenue_by_channel(events: DataFrame, deals: DataFrame) -> DataFrame:
    """Attribute the ``revenue_impact`` of distinct deals to channels under the four standard models."""
    sessions = distinct_activities(
        events, [SESSION_STARTED], through="medium"
    ).selectExpr("customer", "ts", "true as is_session", "session_uid", *CHANNEL)
    conversions = deals.where(
        "ts is not null and revenue_impact is not null"
    ).selectExpr(
        "customer",
        "ts",
        "false as is_session",
        "activity_id as session_uid",
        "revenue_impact",
    )
    activities = sessions.unionByName(conversions, allowMissingColumns=True).where(
        "customer is not null"
    )
    touches = credited_touches(Journeys.of(activities), worth="revenue_impact")
    # Max gives the deal count: a channel's earliest session touches every deal that its later sessions do.
    customer_totals = aggregate_by_customer(
        touches, CHANNEL, F.max("conversions_touched").alias("deals")
    )
    revenue_aggs = [
        F.sum(column).alias(f"{model}_revenue")
        for model, column in zip(STANDARD_MODELS, CREDIT_COLUMNS)
    ]
    return customer_totals.groupBy(*CHANNEL).agg(*sum_columns("deals"), *revenue_aggs)
