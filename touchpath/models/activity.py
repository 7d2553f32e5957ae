"""The activity stream: all customer activity in one table with a fixed ten-column schema.

Activity-specific attributes go into ``feature_json``, so new activity types never change the
schema. To add a web activity, declare another ``ActivitySpec``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, json_tuple

from touchpath.functions.sql_text import is_in, quoted, with_columns
from touchpath.operators.dedupe import first_per_key
from touchpath.operators.skew import HotKeys, salted_join
from touchpath.operators.timeline import Timeline, running_count, next_value
from touchpath.sources.schemas import ACTIVITY_FEED_SCHEMA, ACTIVITY_STREAM_SCHEMA
from touchpath.sources.scratch import materialize, materialize_if_expensive

TRAFFIC_COLUMNS = ("source", "medium", "campaign", "gclid")

# The id excludes the activity name, so both are needed to uniquely identify a row.
ACTIVITY_ID = "md5(nvl(session_uid, '') || '-' || string(unix_micros(ts)))"

# Identifies an activity before deduplication selects the event that determines its id. The highest-cardinality
# column comes first, because Spark sorts fastest when the first column decides the order.
DEDUP_KEY = ["session_uid", "instant", "activity"]

# Two cookies can share a session_uid only if a dash is ambiguous: a cookie's last character or a session id's minus.
_MAY_SPAN_COOKIES = "contains(session_uid, '--') is true"

_OCCURRENCE_KEYS = ("customer", "activity")


@dataclass(frozen=True)
class ActivitySpec:
    """Defines how staged events with a given name map to an activity.

    Events with the same session and timestamp are deduplicated. With ``once_per_session``, only the
    earliest event per session is kept. ``details`` lists additional staged columns for ``feature_json``.
    """

    activity: str
    event_name: str
    details: tuple[str, ...] = ("form_id",)
    once_per_session: bool = False


SESSION_STARTED = ActivitySpec(
    "session_started", "session_start", ("page_referrer",), once_per_session=True
)
FORM_SUBMITTED = ActivitySpec("form_submitted", "form_submit")
CORE_ACTIVITY_SPECS = (SESSION_STARTED, FORM_SUBMITTED)
CORE_EVENTS = tuple(spec.event_name for spec in CORE_ACTIVITY_SPECS)
CORE_ACTIVITIES = tuple(spec.activity for spec in CORE_ACTIVITY_SPECS)
ALL_ACTIVITY_SPECS = (
    *CORE_ACTIVITY_SPECS,
    ActivitySpec("form_started", "form_start"),
    ActivitySpec("lead_generated", "generated_lead"),
    ActivitySpec("file_downloaded", "file_download"),
)

IS_SESSION = f"activity = '{SESSION_STARTED.activity}'"


def _detail_columns(specs: Sequence[ActivitySpec]) -> list[str]:
    return list(dict.fromkeys(column for spec in specs for column in spec.details))


def _event_filter(specs: Iterable[ActivitySpec]) -> str:
    return is_in("event_name", [spec.event_name for spec in specs])


def _case_when(column: str, branches: dict[str, str]) -> str:
    return f"case {column} {' '.join(f'when {quoted(name)} then {sql}' for name, sql in branches.items())} end"


def distinct_activities(
    events: DataFrame,
    specs: Sequence[ActivitySpec] = CORE_ACTIVITY_SPECS,
    through: str | None = None,
    **aggs: str,
) -> DataFrame:
    """Deduplicate batch or streaming staged events into one flat row per activity.

    The key is ``activity``, ``session_uid`` and ``instant`` (null for session starts). The earliest
    event per key is kept, with ties broken by ascending source, medium, campaign, gclid, link and
    details. Later fields cannot affect earlier ones, so callers can set ``through`` to the last field
    they need and avoid shuffling the rest, especially the long URLs. Each entry in ``aggs`` adds a
    column computed as a SQL aggregate over all events with the same key.
    """
    fields = ["ts", *TRAFFIC_COLUMNS, "link", *_detail_columns(specs)]
    fields = fields[: fields.index(through) + 1] if through else fields
    candidates = with_columns(
        events.where(_event_filter(specs)),
        activity=_case_when(
            "event_name", {spec.event_name: quoted(spec.activity) for spec in specs}
        ),
        instant=f"if({_event_filter(spec for spec in specs if spec.once_per_session)}, null, event_timestamp)",
        ts="event_timestamp",
        customer="user_pseudo_id",
        link="page_location",
        # A detail column is a tiebreaker only for events whose spec lists it.
        **{
            name: f"if({_event_filter(s for s in specs if name in s.details)}, {name}, null)"
            for name in _detail_columns(specs)
        },
    )
    return first_per_key(candidates, DEDUP_KEY, [*fields, "customer"], **aggs)


def resolve_customers(activities: DataFrame, identities: DataFrame | None) -> DataFrame:
    """Set ``customer`` to the cookie's ``anon_id``, keeping the cookie as ``anonymous_customer_id``.

    Without ``identities``, every cookie is its own identity and the join is skipped.
    """
    if identities is None:
        return activities.withColumn("anonymous_customer_id", col("customer"))
    cookie_activities = materialize_if_expensive(
        activities.withColumnRenamed("customer", "anonymous_customer_id")
    )
    customer_lookup = identities.selectExpr(
        "user_pseudo_id as anonymous_customer_id", "anon_id as customer"
    )
    return salted_join(
        cookie_activities, customer_lookup, ["anonymous_customer_id"], "left"
    )


def number_activities(activities: DataFrame, tiebreaker: str) -> DataFrame:
    """Add each row's occurrence number and next occurrence timestamp, per customer and activity type."""
    return _with_occurrence_columns(
        Timeline.of(activities, _OCCURRENCE_KEYS, ["ts", tiebreaker])
    )


def _with_occurrence_columns(timeline: Timeline) -> DataFrame:
    return timeline.running(
        activity_occurrence=running_count(), activity_repeated_at=next_value("ts")
    ).rows


def activity_stream(
    events: DataFrame,
    specs: Sequence[ActivitySpec] = CORE_ACTIVITY_SPECS,
    identities: DataFrame | None = None,
) -> DataFrame:
    """Build the ten-column activity stream for ``specs`` in a single pass over the staged events."""
    return _to_stream_schema(
        number_activities(
            _resolved_activities(events, specs, identities), "session_uid"
        ),
        specs,
    )


def hot_cookies(
    events: DataFrame, specs: Sequence[ActivitySpec] = CORE_ACTIVITY_SPECS
) -> HotKeys:
    """Find cookies with too many events matching ``specs`` for one task, as hot keys on ``customer``."""
    return HotKeys.find(
        events.where(_event_filter(specs)).selectExpr("user_pseudo_id as customer"),
        ["customer"],
    )


def build_cookie_stream(
    events: DataFrame, specs: Sequence[ActivitySpec], hot_keys: HotKeys
) -> DataFrame:
    """Build ``activity_stream`` without identities, from a stored events table and its precomputed ``hot_cookies``.

    Only activities that may belong to a hot cookie are materialized, rather than the full dataset.
    """
    order_by = ["ts", "session_uid"]
    if hot_keys:
        maybe_hot = replace(hot_keys, keys=["user_pseudo_id"]).holds() | expr(
            _MAY_SPAN_COOKIES
        )
        timeline = Timeline.of(
            materialize(_resolved_activities(events.where(maybe_hot), specs)),
            _OCCURRENCE_KEYS,
            order_by,
            hot_keys,
        )
        timeline = timeline.including(
            _resolved_activities(events.where(~maybe_hot), specs)
        )
    else:
        timeline = Timeline.of(
            _resolved_activities(events, specs), _OCCURRENCE_KEYS, order_by, hot_keys
        )
    return _to_stream_schema(_with_occurrence_columns(timeline), specs)


def _resolved_activities(
    events: DataFrame,
    specs: Sequence[ActivitySpec],
    identities: DataFrame | None = None,
) -> DataFrame:
    return resolve_customers(
        distinct_activities(events, specs).drop("instant"), identities
    )


def _to_stream_schema(
    activities: DataFrame, specs: Sequence[ActivitySpec]
) -> DataFrame:
    def build_feature_json_sql(spec: ActivitySpec) -> str:
        features = ", ".join(["session_uid", *TRAFFIC_COLUMNS, *spec.details])
        return f"to_json(struct({features}), map('ignoreNullFields', 'false'))"

    stream = with_columns(
        activities,
        activity_id=ACTIVITY_ID,
        revenue_impact="double(null)",
        feature_json=_case_when(
            "activity", {spec.activity: build_feature_json_sql(spec) for spec in specs}
        ),
    )
    return stream.selectExpr(*ACTIVITY_STREAM_SCHEMA.names)


def prepare_feed_activities(feed: DataFrame) -> DataFrame:
    """Deduplicate and number activities from an external feed with at-least-once delivery.

    Rows are dropped if they have a null timestamp or activity name, or use a core web activity's name.
    """
    valid = (
        feed.select(*ACTIVITY_FEED_SCHEMA.names)
        .where("ts is not null")
        .where(~col("activity").isin(*CORE_ACTIVITIES))
    )
    return number_activities(valid.distinct(), "activity_id").select(
        *ACTIVITY_STREAM_SCHEMA.names
    )


def unite(*streams: DataFrame) -> DataFrame:
    """Union activity streams, raising ``ValueError`` if any column names or types differ from the stream schema."""
    expected = sorted(
        (field.name, field.dataType.simpleString()) for field in ACTIVITY_STREAM_SCHEMA
    )
    for stream in streams:
        if sorted(stream.dtypes) != expected:
            raise ValueError(
                f"Not an activity stream; it differs in {sorted(set(stream.dtypes) ^ set(expected))}."
            )
    return reduce(DataFrame.unionByName, streams).select(*ACTIVITY_STREAM_SCHEMA.names)


def with_features(stream: DataFrame, *names: str) -> DataFrame:
    """Extract the named web activity features as string columns, parsing each row's JSON once."""
    return stream.select("*", json_tuple("feature_json", *names).alias(*names))


def as_staged_events(
    stream: DataFrame, specs: Sequence[ActivitySpec] = CORE_ACTIVITY_SPECS
) -> DataFrame:
    """Convert stored activities back to staged events for deduplication against late-arriving events."""
    features = ["session_uid", *TRAFFIC_COLUMNS, *_detail_columns(specs)]
    event_name = _case_when(
        "activity", {spec.activity: quoted(spec.event_name) for spec in specs}
    )
    return with_features(stream, *features).selectExpr(
        f"{event_name} as event_name",
        "ts as event_timestamp",
        "anonymous_customer_id as user_pseudo_id",
        "link as page_location",
        *features,
    )
