"""Staging: filter and flatten the raw export. Rows are not deduplicated in this layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchpath.functions.event_params import param, has_duplicate_param
from touchpath.functions.sql_text import is_in
from touchpath.functions.times import parse_compact_date

# Marketing event names, exactly as they appear in the export.
MARKETING_EVENTS = (
    "session_start",
    "form_submit",
    "form_start",
    "generated_lead",
    "file_download",
)

# Event parameters extracted during staging.
STAGED_PARAMS = (
    "ga_session_id",
    "page_location",
    "page_referrer",
    "form_id",
    "source",
    "medium",
    "campaign",
    "gclid",
)

# Maps each traffic field to its name in the collected_traffic_source struct.
TRAFFIC_FIELDS = {
    "source": "manual_source",
    "medium": "manual_medium",
    "campaign": "manual_campaign_name",
}

# The export's sentinel for an unknown session source, and the placeholder for a missing session ID.
NOT_SET = "(not set)"
NO_SESSION = "no-session"

IS_MARKETING_EVENT = is_in("event_name", MARKETING_EVENTS)


def traffic_candidates(field: str) -> dict[str, str]:
    """Return the candidate SQL expressions for source, medium or campaign, in order of precedence.

    The cookie-level ``traffic_source`` is excluded. It never changes after the first visit,
    so it would mask the source of return visits.
    """
    return {
        "last_click": f"nullif(session_traffic_source_last_click.{field}, '{NOT_SET}')",
        "collected": f"collected_traffic_source.{TRAFFIC_FIELDS[field]}",
        "parameter": param(field),
    }


def staging_errors_sql() -> str:
    """Return SQL for a raw event's array of validation errors: ``event_date`` if invalid, and each duplicate parameter."""
    error_conditions = {"event_date": f"{parse_compact_date('event_date')} is null"}
    error_conditions |= {key: has_duplicate_param(key) for key in STAGED_PARAMS}
    errors_sql = ", ".join(
        f"if({condition}, '{error_name}', null)"
        for error_name, condition in error_conditions.items()
    )
    return f"array_compact(array({errors_sql}))"


def stage_events(
    raw_events: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return one flattened row per marketing event, with the raw ``keep`` columns first. Requires no shuffle.

    An invalid date becomes null and a duplicate parameter resolves to its first value. With ``strict``,
    either one fails the query instead.
    """
    events = raw_events.where(IS_MARKETING_EVENT)
    if strict:
        # Spark may reorder filters, so the assertion itself must pass for non-marketing events.
        is_valid = f"not {IS_MARKETING_EVENT} or size({staging_errors_sql()}) = 0"
        events = events.where(
            f"assert_true({is_valid}, 'Faulty event: ' || array_join({staging_errors_sql()}, ', ')) is null"
        )
    flattened = events.selectExpr(
        *keep,
        f"{parse_compact_date('event_date')} as event_date",
        "timestamp_micros(event_timestamp) as event_timestamp",
        "event_name",
        "user_pseudo_id",
        f"{param('ga_session_id', 'int_value')} as ga_session_id",
        *(
            f"{param(key)} as {key}"
            for key in ("page_location", "page_referrer", "form_id")
        ),
        *(
            f"coalesce({', '.join(traffic_candidates(field).values())}) as {field}"
            for field in TRAFFIC_FIELDS
        ),
        f"coalesce(collected_traffic_source.gclid, {param('gclid')}) as gclid",
        "device.category as device_category",
        "geo.country as country",
    )
    return flattened.selectExpr(
        "*",
        f"user_pseudo_id || '-' || nvl(string(ga_session_id), '{NO_SESSION}') as session_uid",
    )
