"""Campaign reports: attribution, cost, and conversions to upload to the ad platform."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, trunc

from touchpath.functions.times import to_micros, micros_between, utc_date
from touchpath.models.journeys import CAMPAIGN, CHANNEL, Journeys
from touchpath.operators.ranking import with_rank
from touchpath.operators.skew import null_safe_join
from touchpath.reports.breakdown import (
    CREDIT_COLUMNS,
    converters,
    credited_sessions,
    aggregate_by_customer,
    sum_columns,
)


def rank_campaigns(journeys: Journeys) -> DataFrame:
    """Return each campaign's sessions, credit, converters and last-touch rank within its channel."""
    customer_totals = aggregate_by_customer(credited_sessions(journeys), CAMPAIGN)
    campaign_totals = customer_totals.groupBy(*CAMPAIGN).agg(
        *sum_columns("sessions", *CREDIT_COLUMNS), converters()
    )
    return with_rank(
        campaign_totals,
        "last_touch_rank",
        "last_touch_conversions",
        ["campaign"],
        within=CHANNEL,
    )


def monthly_cost(costs: DataFrame) -> DataFrame:
    """Sum cost per campaign and month, using the latest report for each day and breaking ties by highest cost."""
    daily_costs = costs.groupBy("cost_date", *CAMPAIGN).agg(
        expr("max(struct(reported_at, cost)).cost as cost")
    )
    total_cost = expr("cast(nvl(sum(cost), 0) as decimal(22, 2)) as cost")
    return daily_costs.groupBy(
        trunc("cost_date", "month").alias("month"), *CAMPAIGN
    ).agg(total_cost)


def cost_per_conversion(journeys: Journeys, costs: DataFrame) -> DataFrame:
    """Divide monthly campaign cost by the linear credit of that month's sessions, regardless of conversion date."""
    join_keys = ["month", *CAMPAIGN]
    sessions = credited_sessions(journeys).withColumn(
        "month", trunc(utc_date("ts"), "month")
    )
    monthly_credit = sessions.groupBy(*join_keys).agg(
        count("*").alias("sessions"), *sum_columns("linear")
    )
    return null_safe_join(
        monthly_cost(costs), monthly_credit, join_keys, "left"
    ).selectExpr(
        *join_keys,
        "cost",
        "nvl(sessions, 0) as sessions",
        "nvl(linear, 0) as linear_conversions",
        "try_divide(double(cost), linear) as cost_per_conversion",
    )


def last_ad_clicks(journeys: Journeys, lookback: timedelta) -> DataFrame:
    """Return conversions whose last touch with a click ID is within ``lookback``, along with that click."""
    conversions = journeys.with_last("click", "gclid != ''").attributed
    return conversions.where(
        micros_between("click.ts", "conversion_at") <= to_micros(lookback)
    ).selectExpr(
        "conversion_id",
        "click.gclid",
        "click.campaign",
        "click.ts as click_at",
        "conversion_at",
        "form_id",
    )
