"""Jobs that each build one model from the tables in a data directory.

When given a ``target``, a job overwrites its table in the warehouse at that location and runs the
model's data tests. Test failures are logged and recorded in the warehouse metadata. These jobs read
the raw export. To build a model from its published upstream tables, see ``plans.build.rebuild``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from touchpath import example_dates
from touchpath.models import activity, attribution, identity, marts, staging, stitching
from touchpath.models.inputs import (
    read_crm,
    read_journeys,
    read_spine,
    staged_events,
    read_staging_input,
    stitched_identities,
    stitched_journeys,
)
from touchpath.models.journeys import CAMPAIGN, Journeys
from touchpath.plans import catalog
from touchpath.sinks.warehouse import publishing
from touchpath.sources.tables import read_table

STITCHED_IDENTITIES_TABLE = "identity.identity_stitch"


def stage_events(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Filter to the five marketing event types, flatten their parameters and resolve the traffic source.

    Downstream models read this flat table instead of the nested export. It has one row per raw event across
    all shards, including duplicates. With ``strict``, an invalid date or a duplicate parameter fails the job.
    """
    with publishing(spark, target) as warehouse:
        events = staging.stage_events(
            read_staging_input(spark, data_dir), strict=strict
        )
        return catalog.STAGED_EVENTS.publish(warehouse, events)


def identity_anon(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the visitor table, with one row per cookie and its first-seen and last-seen timestamps.

    This is the spine of the user mart and covers staged events only. Events without a cookie are grouped into
    a single null row, which the data tests report.
    """
    with publishing(spark, target) as warehouse:
        return catalog.ANON.publish(warehouse, read_spine(spark, data_dir))


def identity_person(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    matched_at: datetime | None = example_dates.RUN_TIME,
) -> DataFrame:
    """Match visitors to CRM contacts on the email addresses they entered in forms.

    This shows sales a known lead's site activity. Matching is many-to-many, with one row per contact and visitor
    pair, and ignores case and surrounding spaces. If ``matched_at`` is None, the current time is used.
    """
    matched_at = matched_at or datetime.now(timezone.utc)
    with publishing(spark, target) as warehouse:
        people = identity.resolve_people(
            read_spine(spark, data_dir), read_crm(spark, data_dir), matched_at
        )
        return catalog.PERSON.publish(warehouse, people)


def identity_account(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    matched_at: datetime | None = example_dates.RUN_TIME,
) -> DataFrame:
    """Resolve the company account of each contact matched to a visitor.

    Purchases are made by companies, so reports also need the account grain. Returns one row per matched contact
    whose account exists in the CRM. If ``matched_at`` is None, the current time is used.
    """
    matched_at = matched_at or datetime.now(timezone.utc)
    with publishing(spark, target) as warehouse:
        accounts = identity.resolve_accounts(
            read_spine(spark, data_dir), read_crm(spark, data_dir), matched_at
        )
        return catalog.ACCOUNT.publish(warehouse, accounts)


def identity_stitch(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stitch cookies connected by links or sign-ins into one identity, keyed by the minimum cookie ID.

    Without stitching, each new device or renewed cookie looks like a new visitor. Returns one row per cookie with
    staged events. Links are followed transitively to any depth, including through cookies without events.
    """
    with publishing(spark, target) as warehouse:
        return warehouse.publish(
            STITCHED_IDENTITIES_TABLE,
            stitching.with_group_size(stitched_identities(spark, data_dir)),
        )


def activity_session_started(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build one touchpoint activity per session from its earliest start event.

    These are the touches that attribution credits. Start events without a cookie are indistinguishable and
    collapse into a single session.
    """
    with publishing(spark, target) as warehouse:
        sessions = activity.activity_stream(
            staged_events(spark, data_dir), [activity.SESSION_STARTED]
        )
        return catalog.SESSIONS.publish(warehouse, sessions)


def activity_form_submitted(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build one conversion activity per form submission, deduplicating repeated tag fires.

    These are the conversions that the attribution models allocate. Submissions are deduplicated by session
    and timestamp.
    """
    with publishing(spark, target) as warehouse:
        conversions = activity.activity_stream(
            staged_events(spark, data_dir), [activity.FORM_SUBMITTED]
        )
        return catalog.CONVERSIONS.publish(warehouse, conversions)


def activity_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Combine session starts and conversions into a ten-column activity stream.

    The shared schema lets any two activities be joined by customer and time. A start and a submission with the same
    session and timestamp share an ID, so the composite key is ``activity`` and ``activity_id``.
    """
    with publishing(spark, target) as warehouse:
        return catalog.STREAM.publish(
            warehouse, activity.activity_stream(staged_events(spark, data_dir))
        )


def activity_stream_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity stream including form starts, leads and file downloads.

    These show the steps around a conversion. Each type follows the form submission rules and is numbered separately.
    """
    return activity.activity_stream(
        staged_events(spark, data_dir), activity.ALL_ACTIVITY_SPECS
    )


def activity_stream_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity stream including the feed from the email, sales, billing and support systems.

    This puts a customer's full history in one table. Feed activities with a timestamp and a name are
    deduplicated and otherwise kept as delivered.
    """
    web_stream = activity.activity_stream(staged_events(spark, data_dir))
    return activity.unite(
        web_stream,
        activity.prepare_feed_activities(read_table(spark, data_dir, "activity_feed")),
    )


def activity_stream_stitched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity stream by stitched identity, numbering activities across each person's cookies.

    The cookie ID is preserved in ``anonymous_customer_id``. Any model that accepts a stream can use this one for
    person-level results.
    """
    return activity.activity_stream(
        staged_events(spark, data_dir), identities=stitched_identities(spark, data_dir)
    )


def attribution_first_touch(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Attribute each conversion to the customer's earliest preceding session.

    This favours channels that drive awareness. Returns one row per conversion with at least one touch.
    """
    with publishing(spark, target) as warehouse:
        return catalog.FIRST_TOUCH.publish(
            warehouse, attribution.first_touch(read_journeys(spark, data_dir))
        )


def attribution_last_touch(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Attribute each conversion to the customer's latest preceding session.

    This favours bottom-of-funnel channels. Returns one row per conversion with at least one touch. A session
    that starts at the same timestamp as the conversion is not a touch.
    """
    with publishing(spark, target) as warehouse:
        return catalog.LAST_TOUCH.publish(
            warehouse, attribution.last_touch(read_journeys(spark, data_dir))
        )


def attribution_linear(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split each conversion's credit equally across the customer's preceding sessions.

    This makes no assumption about which visit mattered. Returns one row per conversion and touch, so a session
    receives credit from every later conversion.
    """
    with publishing(spark, target) as warehouse:
        return catalog.LINEAR.publish(
            warehouse, attribution.linear(read_journeys(spark, data_dir))
        )


def attribution_position_based(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Attribute 40% of each conversion to the first touch, 40% to the last and 20% to those in between.

    This weights acquisition and closing above nurturing. Returns one row per conversion and touch. A single touch
    gets full credit, and two touches get 50% each.
    """
    with publishing(spark, target) as warehouse:
        return catalog.POSITION_BASED.publish(
            warehouse, attribution.position_based(read_journeys(spark, data_dir))
        )


def attribution_lookback_window(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Split each conversion's credit equally across the sessions in its lookback window.

    This prevents old visits from receiving credit. A touch qualifies if it is at most ``lookback`` before the
    conversion. Conversions with no qualifying touch are omitted.
    """
    return attribution.linear_with_lookback(read_journeys(spark, data_dir), lookback)


def attribution_time_decay(
    spark: SparkSession, data_dir: str, half_life: timedelta = timedelta(days=7)
) -> DataFrame:
    """Split each conversion's credit across its sessions using exponential time decay.

    This suits short sales cycles. Returns one row per conversion and touch. A touch's weight halves with every
    ``half_life`` of age.
    """
    return attribution.time_decay(read_journeys(spark, data_dir), half_life)


def attribution_last_non_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to its latest non-direct session, if there is one.

    Direct visitors learned of the site through some other channel, so sessions with a null or direct source are
    used only as a fallback.
    """
    return attribution.last_non_direct(read_journeys(spark, data_dir))


def attribution_since_previous_conversion(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Split each conversion's credit equally across the sessions since the customer's previous conversion.

    This prevents an early session from being credited again for each repeat conversion. Each session appears
    in at most one row.
    """
    return attribution.since_previous_conversion(read_journeys(spark, data_dir))


def attribution_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit per session under the four standard models, as a compact base for breakdowns.

    Returns one row per session, with zero credit if no conversion followed. Totals match those of the much
    larger touch-level tables.
    """
    sessions = attribution.session_credit(read_journeys(spark, data_dir)).rows.where(
        "is_session"
    )
    credit_columns = [
        f"{model} as {model}_conversions" for model in attribution.STANDARD_MODELS
    ]
    return sessions.selectExpr(
        "session_uid",
        "customer",
        "ts",
        *CAMPAIGN,
        "conversions_touched",
        *credit_columns,
    )


def attribution_cross_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each conversion's first and last touch across all of the person's stitched cookies.

    This recovers journeys that began on one device and ended on another. Returns one row per conversion with
    at least one touch, including its touch count.
    """
    return attribution.cross_device_touches(
        stitched_journeys(spark, data_dir, "medium")
    )


def analytics_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session mart: channel, landing page, and counts of form starts, conversions, leads and downloads.

    Returns one row per session with a start event and a non-null cookie, for visit-level analysis. Repeated tag
    fires are deduplicated.
    """
    return marts.session_mart(staged_events(spark, data_dir))


def analytics_user(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the user mart: session counts, conversion counts and channels per visitor.

    Returns one row per cookie. Each first-touch and last-touch column skips nulls independently. The conversion
    columns hold the touches of the latest attributed conversion, without skipping nulls.
    """
    with publishing(spark, target) as warehouse:
        mart = marts.user_mart(
            read_spine(spark, data_dir), read_journeys(spark, data_dir, "medium")
        )
        return catalog.USER_MART.publish(warehouse, mart)


def analytics_user_stitched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user mart with one row per stitched identity.

    This counts people rather than browsers. Session and conversion totals match the cookie-level mart.
    """
    return marts.stitched_user_mart(
        stitched_identities(spark, data_dir), staged_events(spark, data_dir)
    )


def analytics_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user mart per matched CRM contact, for syncing each lead's first and last channel back to the CRM.

    A contact's metrics cover all cookies that submitted its email address, so a shared cookie counts towards
    each of its contacts.
    """
    return marts.person_mart(
        read_spine(spark, data_dir),
        staged_events(spark, data_dir),
        read_crm(spark, data_dir),
    )


def analytics_marketing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the channel mart: sessions and conversions, plus credit and converters under the four standard models.

    This shows how channel performance varies by model. Returns one row per source and medium that started a session.
    ``total_conversions`` is grouped by the conversion's own channel, and credit by the channels of its touches.
    """
    with publishing(spark, target) as warehouse:
        totals = marts.channel_totals(read_journeys(spark, data_dir, "medium"))
        return catalog.CHANNEL_MART.publish(warehouse, marts.channel_mart(totals))


def analytics_marketing_direct_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel mart, treating a null source or medium as direct traffic.

    Marketers consider the two equivalent. Nulls are filled before aggregation, so a customer with both counts as
    one converter.
    """
    activities = activity.distinct_activities(
        staged_events(spark, data_dir), through="medium"
    )
    return marts.channel_mart(
        marts.channel_totals(
            Journeys.from_activities(marts.fill_missing_as_direct(activities))
        )
    )


def analytics_marketing_stitched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel mart, attributing credit and counting converters by stitched identity.

    Comparing it with the cookie-level mart shows which channels lose credit when visitors switch devices.
    """
    return marts.channel_mart(
        marts.channel_totals(stitched_journeys(spark, data_dir, "medium"))
    )
