"""Analytics marts at session, visitor, person and channel grain."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from touchpath.models.activity import (
    ALL_ACTIVITY_SPECS,
    IS_SESSION,
    distinct_activities,
    with_features,
)
from touchpath.models.attribution import (
    DIRECT_SOURCE,
    NO_MEDIUM,
    STANDARD_MODELS,
    session_credit,
)
from touchpath.models.identity import CrmTables
from touchpath.models.journeys import CAMPAIGN, CHANNEL, IS_ATTRIBUTED, Journeys
from touchpath.operators.dedupe import first_per_key
from touchpath.operators.skew import salted_join

_TOUCH_AGGREGATES = {"first": "min", "last": "max"}
_TOUCH_COLUMN_SPECS = {
    f"{touch}_touch_{field}": (agg_func, field)
    for touch, agg_func in _TOUCH_AGGREGATES.items()
    for field in CHANNEL
}
_COUNT_COLUMNS = ("num_sessions", "total_conversions")

# Maps each credit column of the channel mart to its unique converter count column.
CREDIT_CONVERTERS = {
    f"{model}_conversions": f"{model}_unique_converters" for model in STANDARD_MODELS
}

# Maps each count column of the session mart to the activity it counts.
SESSION_COUNTS = {
    "form_starts": "form_started",
    "conversions": "form_submitted",
    "leads": "lead_generated",
    "downloads": "file_downloaded",
}


def session_mart(events: DataFrame) -> DataFrame:
    """Return start attributes, last activity time and activity counts for each started session with a non-null cookie."""
    activities = distinct_activities(
        events.where("user_pseudo_id is not null"), ALL_ACTIVITY_SPECS, through="link"
    )
    start_expr = f"if({IS_SESSION}, struct(customer, ts as started_at, {', '.join(CAMPAIGN)}, link), null) as start"
    count_exprs = {
        name: f"count_if(activity = '{activity}')"
        for name, activity in SESSION_COUNTS.items()
    }
    sessions = first_per_key(
        activities.selectExpr("*", start_expr),
        ["session_uid"],
        ["start"],
        last_active_at="max(ts)",
        **count_exprs,
    )
    return sessions.where("start is not null").selectExpr(
        "session_uid", "start.*", "last_active_at", *count_exprs
    )


def _visit_aggregates() -> list[Column]:
    """Return aggregates for the counts and the first and last non-null session source and medium, chosen independently."""
    touch_exprs = [
        f"{agg_func}(if(is_session and {field} is not null, struct(ts, session_uid, {field} as value), null)) as {name}"
        for name, (agg_func, field) in _TOUCH_COLUMN_SPECS.items()
    ]
    count_exprs = [
        "count_if(is_session) as num_sessions",
        "count_if(not is_session) as total_conversions",
    ]
    return [expr(sql) for sql in count_exprs + touch_exprs]


def _visit_columns() -> list[str]:
    count_exprs = (f"nvl({name}, 0) as {name}" for name in _COUNT_COLUMNS)
    touch_exprs = (f"{name}.value as {name}" for name in _TOUCH_COLUMN_SPECS)
    return ["first_seen_at", "last_seen_at", *count_exprs, *touch_exprs]


def user_mart(spine: DataFrame, journeys: Journeys) -> DataFrame:
    """Return each visitor's counts, plus the first and last channel overall and for the latest attributed conversion."""
    latest_conversion = expr(
        f"max(if({IS_ATTRIBUTED}, struct(ts, first, last), null)) as latest"
    )
    visit_summary = (
        journeys.identified()
        .timeline.rows.groupBy(expr("customer as anon_id"))
        .agg(*_visit_aggregates(), latest_conversion)
    )
    conversion_columns = [
        f"latest.{touch}.{field} as {touch}_touch_conversion_{field}"
        for touch in _TOUCH_AGGREGATES
        for field in CHANNEL
    ]
    return spine.join(visit_summary, "anon_id", "left").selectExpr(
        "anon_id", *_visit_columns(), *conversion_columns
    )


def user_mart_from_credit(
    spine: DataFrame, stream: DataFrame, first_touch: DataFrame, last_touch: DataFrame
) -> DataFrame:
    """Build the user mart from persisted models. Each pair of conversion columns reflects its own table, even if stale."""
    attribution_tables = [
        table.selectExpr(
            "customer",
            f"struct(conversion_at, conversion_id, {', '.join(CHANNEL)}) as {touch}",
        )
        for touch, table in zip(_TOUCH_AGGREGATES, (first_touch, last_touch))
    ]
    facts = _union_all(_select_visits(stream), *attribution_tables).where(
        "customer is not null"
    )
    latest_conversions = [F.max(touch).alias(touch) for touch in _TOUCH_AGGREGATES]
    visit_summary = facts.groupBy(expr("customer as anon_id")).agg(
        *_visit_aggregates(), *latest_conversions
    )
    conversion_columns = [
        f"{touch}.{field} as {touch}_touch_conversion_{field}"
        for touch in _TOUCH_AGGREGATES
        for field in CHANNEL
    ]
    return spine.join(visit_summary, "anon_id", "left").selectExpr(
        "anon_id", *_visit_columns(), *conversion_columns
    )


def _select_visits(stream: DataFrame) -> DataFrame:
    features = ["session_uid", *CHANNEL]
    return with_features(stream, *features).selectExpr(
        "customer", "ts", f"{IS_SESSION} as is_session", *features
    )


def _union_all(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, so that a single aggregation replaces separate aggregations and joins."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def stitched_user_mart(identities: DataFrame, events: DataFrame) -> DataFrame:
    """Build the user mart for stitched ``identities``, with each identity's cookie count as ``cookies``."""
    people = _merge_summaries_by("anon_id", _with_cookie_summary(identities, events))
    return people.selectExpr("anon_id", "cookies", *_visit_columns())


def person_mart(spine: DataFrame, events: DataFrame, crm: CrmTables) -> DataFrame:
    """Build the user mart for CRM contacts matched to visitors.

    Contacts with the same email address match the same visitors, so visitors are aggregated per address
    first. This avoids a many-to-many join explosion on widely shared addresses.
    """
    address_summary = _merge_summaries_by(
        "address", crm.addresses_of(_with_cookie_summary(spine, events))
    )
    people = salted_join(crm.people(), address_summary, ["address"])
    return people.selectExpr("person_id", "account_id", "cookies", *_visit_columns())


def _with_cookie_summary(cookies: DataFrame, events: DataFrame) -> DataFrame:
    """Add mergeable per-cookie aggregates, to avoid joining individual activities to people."""
    activities = distinct_activities(events, through="medium").selectExpr(
        "*", f"{IS_SESSION} as is_session"
    )
    visit_summary = activities.groupBy(expr("customer as user_pseudo_id")).agg(
        *_visit_aggregates()
    )
    return cookies.join(visit_summary, "user_pseudo_id", "left")


def _merge_summaries_by(key: str, cookies: DataFrame) -> DataFrame:
    agg_funcs = {"first_seen_at": "min", "last_seen_at": "max"} | dict.fromkeys(
        _COUNT_COLUMNS, "sum"
    )
    agg_funcs |= {name: agg_func for name, (agg_func, _) in _TOUCH_COLUMN_SPECS.items()}
    agg_exprs = [
        "count(*) as cookies",
        *(f"{agg_func}({name}) as {name}" for name, agg_func in agg_funcs.items()),
    ]
    return cookies.groupBy(key).agg(*map(expr, agg_exprs))


def channel_totals(journeys: Journeys) -> DataFrame:
    """Aggregate sessions, conversions, credit and converters by channel, including channels with no sessions.

    Every metric is a sum over customers, so totals are additive across disjoint sets of customers.
    """
    return _aggregate_by_channel(session_credit(journeys).rows, journeys.converter)


def channel_totals_from_credit(
    stream: DataFrame, *attribution_tables: DataFrame
) -> DataFrame:
    """Compute ``channel_totals`` from a persisted stream and four attribution tables in ``STANDARD_MODELS`` order."""
    weights = [
        table.selectExpr("customer", *CHANNEL, f"credit_weight as {model}")
        for model, table in zip(STANDARD_MODELS, attribution_tables)
    ]
    return _aggregate_by_channel(
        _union_all(_select_visits(stream), *weights).fillna(0.0, STANDARD_MODELS),
        "customer",
    )


def _aggregate_by_channel(facts: DataFrame, customer_expr: str) -> DataFrame:
    customer_totals = facts.groupBy(expr(customer_expr), *CHANNEL).agg(
        expr("count_if(is_session) as total_sessions"),
        expr("count_if(not is_session) as total_conversions"),
        *(expr(f"sum({model}) as {model}_conversions") for model in STANDARD_MODELS),
    )
    agg_exprs = ["sum(total_sessions) as total_sessions"]
    for metric, converter_column in {
        "total_conversions": "total_unique_converters",
        **CREDIT_CONVERTERS,
    }.items():
        agg_exprs += [
            f"sum({metric}) as {metric}",
            f"count(if({metric} > 0, customer, null)) as {converter_column}",
        ]
    return customer_totals.groupBy(*CHANNEL).agg(*map(expr, agg_exprs))


def channel_mart(totals: DataFrame) -> DataFrame:
    """Filter ``channel_totals`` to channels with at least one session. Null is treated as a distinct channel value."""
    return totals.where("total_sessions > 0")


def fill_missing_as_direct(df: DataFrame) -> DataFrame:
    """Fill a null source or medium with the value for direct traffic."""
    return df.fillna({"source": DIRECT_SOURCE, "medium": NO_MEDIUM})
