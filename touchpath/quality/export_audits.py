"""Data quality audits of the raw export."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from touchpath.functions.fingerprint import fingerprint
from touchpath.functions.times import to_micros
from touchpath.models.staging import (
    IS_MARKETING_EVENT,
    TRAFFIC_FIELDS,
    staging_errors_sql,
    traffic_candidates,
)
from touchpath.sources.export import arrival_delay, shard_day
from touchpath.sources.schemas import EVENT_SCHEMA


def find_invalid_events(raw_events: DataFrame) -> DataFrame:
    """Return the raw marketing events that strict staging would reject, one row per event and ``fault``."""
    return raw_events.where(IS_MARKETING_EVENT).selectExpr(
        "*", f"explode({staging_errors_sql()}) as fault"
    )


def audit_shards(raw_events: DataFrame, late_after: timedelta) -> DataFrame:
    """Report each shard's total, duplicate, late and wrong-day row counts, and its event time range.

    Duplicates are detected by a fingerprint of the whole event, so 16 bytes are shuffled instead of the payload.
    """
    conditions = {
        "row_count": lit(True),
        "staged_rows": expr(IS_MARKETING_EVENT),
        "no_visitor_rows": col("user_pseudo_id").isNull(),
        "late_rows": arrival_delay() > to_micros(late_after),
        "wrong_day_rows": col("event_date") != shard_day(),
    }
    event_counts = raw_events.groupBy(
        "shard", "event_timestamp", *map(expr, fingerprint(EVENT_SCHEMA))
    ).agg(*(count_if(condition).alias(name) for name, condition in conditions.items()))
    row_count, *other_counts = (F.sum(name).alias(name) for name in conditions)
    return event_counts.groupBy("shard").agg(
        row_count,
        expr("sum(row_count - 1) as repeated_rows"),
        *other_counts,
        expr("timestamp_micros(min(event_timestamp)) as first_event_at"),
        expr("timestamp_micros(max(event_timestamp)) as last_event_at"),
    )


def profile_params(raw_events: DataFrame) -> DataFrame:
    """Count entries, values of each type and distinct strings per event name and parameter key."""
    entries = raw_events.select(
        "event_name", explode("event_params").alias("entry")
    ).where("entry is not null")
    param_values = entries.selectExpr(
        "event_name",
        "entry.key as param_key",
        "entry.value.string_value as text",
        "entry.value.int_value is not null as has_int",
        "nvl(entry.value.float_value, entry.value.double_value) is not null as has_float",
    )
    return param_values.groupBy("event_name", "param_key").agg(
        count("*").alias("entries"),
        count("text").alias("string_values"),
        count_if("has_int").alias("int_values"),
        count_if("has_float").alias("float_values"),
        expr(
            "count_if(text is null and not has_int and not has_float) as empty_values"
        ),
        countDistinct("text").alias("distinct_strings"),
    )


def tier_usage(raw_events: DataFrame) -> DataFrame:
    """Count events and conflicts with lower-priority tiers, per event name, traffic field and supplying tier."""

    def build_tier_struct(field: str) -> str:
        values_sql = ", ".join(
            f"{sql} as {tier}" for tier, sql in traffic_candidates(field).items()
        )
        return f"struct('{field}' as field, {values_sql})"

    structs_sql = ", ".join(map(build_tier_struct, TRAFFIC_FIELDS))
    candidates = raw_events.where(IS_MARKETING_EVENT).selectExpr(
        "event_name", f"inline(array({structs_sql}))"
    )
    tiers = candidates.columns[2:]
    tier = coalesce(*(when(col(name).isNotNull(), name) for name in tiers), lit("none"))
    has_conflict = least(*tiers) != greatest(*tiers)
    return candidates.groupBy("event_name", "field", tier.alias("tier")).agg(
        count("*").alias("events"), count_if(has_conflict).alias("conflicts")
    )
