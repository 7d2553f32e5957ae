"""Attribution models that distribute one unit of credit per conversion across its touches.

Every model returns one row per conversion and credited touch, in the schema of ``to_credit_rows``.
Reports that only need totals use ``session_credit``, which avoids generating those pairs.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from touchpath.functions.times import to_micros, micros_between
from touchpath.models.journeys import CAMPAIGN, CHANNEL, Journeys, Paths
from touchpath.operators.timeline import Timeline, running_count, later, overall
from touchpath.sources.scratch import materialize_if_expensive

STANDARD_MODELS = ("first_touch", "last_touch", "linear", "position_based")

# The source and medium that the export assigns to direct traffic (no referrer or campaign).
DIRECT_SOURCE = "(direct)"
NO_MEDIUM = "(none)"

# Position-based credit: the share for each of the first and last touches, and the total for all middle touches.
END_SHARE = 0.4
MIDDLE_SHARE = 0.2


def _end_weight(touch_count: str) -> str:
    return f"if({touch_count} > 2, {END_SHARE}d, try_divide(1d, {touch_count}))"


def _middle_weight(touch_count: str) -> str:
    return f"if({touch_count} > 2, {MIDDLE_SHARE}d / ({touch_count} - 2), 0d)"


def to_credit_rows(touches: DataFrame, weight_sql: str) -> DataFrame:
    """Project conversion-touch pairs to the output schema shared by all models."""
    keys = "conversion_id", "session_uid", "customer"
    return touches.selectExpr(
        *keys,
        *CAMPAIGN,
        "activity_at",
        "conversion_at",
        f"{weight_sql} as credit_weight",
    )


def _single_touch_credit(journeys: Journeys, touch_sql: str) -> DataFrame:
    credited = journeys.attributed.selectExpr(
        "conversion_id", "customer", "conversion_at", f"{touch_sql} as touch"
    )
    return to_credit_rows(
        credited.selectExpr("*", "touch.*", "touch.ts as activity_at"), "1d"
    )


def first_touch(journeys: Journeys) -> DataFrame:
    """Assign all credit to the earliest touch."""
    return _single_touch_credit(journeys, "first")


def last_touch(journeys: Journeys) -> DataFrame:
    """Assign all credit to the latest touch."""
    return _single_touch_credit(journeys, "last")


def last_non_direct(journeys: Journeys) -> DataFrame:
    """Assign all credit to the latest touch with a non-null, non-direct source, falling back to the last touch."""
    return _single_touch_credit(
        journeys.with_last("referred", f"source != '{DIRECT_SOURCE}'"),
        "coalesce(referred, last)",
    )


def linear(journeys: Journeys) -> DataFrame:
    """Split credit equally across all touches."""
    return to_credit_rows(journeys.paths().touches(), "1d / touches")


def position_based(journeys: Journeys) -> DataFrame:
    """Assign 40% each to the first and last touch and 20% across the rest. One or two touches share equally."""
    weight_sql = f"if(step in (1, touches), {_end_weight('touches')}, {_middle_weight('touches')})"
    return to_credit_rows(journeys.paths().touches(), weight_sql)


def linear_with_lookback(journeys: Journeys, lookback: timedelta) -> DataFrame:
    """Split credit equally across touches in the ``lookback`` window, omitting conversions that have none.

    Each conversion is shifted back to the start of its window. Sessions that still precede it are
    outside the window, and its remaining touches receive the credit.
    """
    paths = journeys.paths()
    window_starts = paths.conversions.selectExpr(
        "*", f"unix_micros(conversion_at) - {to_micros(lookback)}L as moment"
    )
    sessions = paths.sessions.selectExpr(
        "customer", "unix_micros(activity_at) as moment", "step"
    )
    combined = window_starts.unionByName(sessions, allowMissingColumns=True)
    # Conversions have a null step and sort before sessions at the same time, making the window start inclusive.
    timeline = Timeline.of(combined, ["customer"], ["moment", "step", "conversion_id"])
    counts = timeline.running(too_old=running_count("step is not null")).rows.where(
        "step is null"
    )
    conversions = materialize_if_expensive(
        counts.selectExpr(*paths.conversions.columns, "touches - too_old as recent")
    )
    return to_credit_rows(
        replace(paths, conversions=conversions).touches(last="recent"), "1d / recent"
    )


def weighted_credit(paths: Paths, weight: Column) -> DataFrame:
    """Split credit in proportion to ``weight``, a positive expression over the columns of ``Paths.touches``.

    Touches are generated twice: once to sum the weights and once to normalize them. This is cheaper
    than shuffling them, and avoids sending all touches of a very long path to a single task.
    """
    weight_totals = (
        paths.touches()
        .groupBy(*paths.conversions.columns)
        .agg(F.sum(weight).alias("total_weight"))
    )
    touches = replace(
        paths, conversions=materialize_if_expensive(weight_totals)
    ).touches()
    return to_credit_rows(touches.withColumn("weight", weight), "weight / total_weight")


def time_decay(journeys: Journeys, half_life: timedelta) -> DataFrame:
    """Weight touches by exponential decay with the given ``half_life``.

    Age is measured from the last touch rather than the conversion. The shares are the same, but this
    prevents all weights from underflowing to zero when every touch is very old.
    """
    half_lives = micros_between("activity_at", "last_touch_at") / to_micros(half_life)
    return weighted_credit(journeys.paths(), F.pow(lit(0.5), half_lives))


def since_previous_conversion(journeys: Journeys) -> DataFrame:
    """Split each conversion's credit equally across the sessions since the previous conversion."""
    timeline = journeys.converting().timeline.running(
        ["leg"],
        conversion_id=overall("max", "conversion_id"),
        conversion_at=overall("max", "ts"),
        touches=overall("sum", "int(is_session)"),
    )
    return to_credit_rows(
        timeline.rows.where("is_session").withColumnRenamed("ts", "activity_at"),
        "1d / touches",
    )


def cross_device_touches(journeys: Journeys) -> DataFrame:
    """Return each conversion's first and last touch in stitched journeys, flagging last touches from another cookie."""
    touch_columns = [
        f"{end}.{field} as {end}_{field}"
        for end in ("first", "last")
        for field in ("session_uid", *CHANNEL)
    ]
    return journeys.attributed.selectExpr(
        "conversion_id",
        "customer as anon_id",
        "conversion_at",
        "touches",
        *touch_columns,
        "last.anonymous_customer_id != anonymous_customer_id as other_cookie",
    )


def session_credit(journeys: Journeys, value_column: str | None = None) -> Timeline:
    """Compute each session's total credit across all conversions, in linear time.

    Adds one column per standard model, plus ``conversions_touched`` and ``conversions_closed``. All are
    0 on conversion rows. Each conversion is weighted by ``value_column``, or 1 by default. A conversion
    after n sessions contributes a known amount to each, so a session's credit is a sum over later rows.
    """

    def build_credit_sql(share: str) -> str:
        return f"if(is_session, null, {value_column or 1} * {share})"

    end_weight = _end_weight("step")
    middle_weight = _middle_weight("step")
    timeline = journeys.timeline.running(
        next_leg=later("min", "if(is_session, leg, null)"),
        in_full=later("sum", build_credit_sql("1d")),
        linear=later("sum", build_credit_sql("try_divide(1d, step)")),
        as_opener=later("sum", build_credit_sql(end_weight)),
        as_middle=later("sum", build_credit_sql(middle_weight)),
    )
    conversions_closed = "nvl(next_leg - leg, conversions_ahead)"
    last_touch_credit = f"double({conversions_closed})"
    if value_column is not None:
        timeline = timeline.running(
            ["step"], as_closer=overall("sum", build_credit_sql("1d"))
        )
        last_touch_credit = "nvl(as_closer, 0)"
    metrics = {
        "conversions_touched": "conversions_ahead",
        "conversions_closed": conversions_closed,
        "first_touch": "if(step = 1, in_full, 0)",
        "last_touch": last_touch_credit,
        "linear": "linear",
        "position_based": f"if(step = 1, as_opener, as_middle + {last_touch_credit} * ({end_weight} - {middle_weight}))",
    }
    is_touch = "is_session and customer is not null and conversions_ahead > 0"
    return timeline.with_columns(
        **{name: f"if({is_touch}, {sql}, 0)" for name, sql in metrics.items()}
    )
