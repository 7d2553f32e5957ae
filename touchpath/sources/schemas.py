"""Explicit input schemas, which avoid an extra pass over the files for schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def struct_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases``, followed by the nullable ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_SCHEMA = struct_schema(
    event_date=TEXT,
    event_timestamp=LONG,
    event_name=TEXT,
    event_params=ArrayType(
        struct_schema(
            key=TEXT,
            value=struct_schema(
                string_value=TEXT,
                int_value=LONG,
                float_value=DOUBLE,
                double_value=DOUBLE,
            ),
        )
    ),
    user_id=TEXT,
    user_pseudo_id=TEXT,
    traffic_source=struct_schema(name=TEXT, medium=TEXT, source=TEXT),
    session_traffic_source_last_click=struct_schema(
        source=TEXT, medium=TEXT, campaign=TEXT
    ),
    collected_traffic_source=struct_schema(
        manual_source=TEXT, manual_medium=TEXT, manual_campaign_name=TEXT, gclid=TEXT
    ),
    device=struct_schema(category=TEXT, operating_system=TEXT),
    geo=struct_schema(country=TEXT),
)

# The event fields that staging reads. Spark can't automatically prune the nested value fields in the array.
STAGING_INPUT_SCHEMA = struct_schema(
    event_date=TEXT,
    event_timestamp=LONG,
    event_name=TEXT,
    event_params=ArrayType(
        struct_schema(key=TEXT, value=struct_schema(string_value=TEXT, int_value=LONG))
    ),
    user_pseudo_id=TEXT,
    session_traffic_source_last_click=EVENT_SCHEMA[
        "session_traffic_source_last_click"
    ].dataType,
    collected_traffic_source=EVENT_SCHEMA["collected_traffic_source"].dataType,
    device=struct_schema(category=TEXT),
    geo=struct_schema(country=TEXT),
)

DELIVERY_SCHEMA = struct_schema(shard=TEXT, loaded_at=INSTANT)

WEB_EVENTS_SCHEMA = struct_schema(EVENT_SCHEMA, DELIVERY_SCHEMA)

EXPORT_LINES_SCHEMA = struct_schema(line_id=LONG, file_name=TEXT, line=TEXT)

ACTIVITY_FEED_SCHEMA = struct_schema(
    activity_id=TEXT,
    ts=INSTANT,
    customer=TEXT,
    activity=TEXT,
    anonymous_customer_id=TEXT,
    revenue_impact=DOUBLE,
    link=TEXT,
    feature_json=TEXT,
)

ACTIVITY_STREAM_SCHEMA = struct_schema(
    ACTIVITY_FEED_SCHEMA, activity_occurrence=LONG, activity_repeated_at=INSTANT
)

TABLE_SCHEMAS = {
    "web_events": WEB_EVENTS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "activity_feed": ACTIVITY_FEED_SCHEMA,
    "cookie_links": struct_schema(
        user_pseudo_id=TEXT, linked_pseudo_id=TEXT, link_type=TEXT, linked_at=INSTANT
    ),
    "visitor_emails": struct_schema(
        user_pseudo_id=TEXT, email=TEXT, form_id=TEXT, captured_at=INSTANT
    ),
    "crm_contacts": struct_schema(
        contact_id=TEXT, email=TEXT, account_id=TEXT, created_at=INSTANT
    ),
    "crm_accounts": struct_schema(
        account_id=TEXT, account_name=TEXT, parent_account_id=TEXT, industry=TEXT
    ),
    "campaign_costs": struct_schema(
        cost_date=DateType(),
        source=TEXT,
        medium=TEXT,
        campaign=TEXT,
        cost=DecimalType(12, 2),
        reported_at=INSTANT,
    ),
}
