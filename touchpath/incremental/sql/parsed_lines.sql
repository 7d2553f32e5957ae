-- Each JSON line with its status, and the event's fields in the shape of the raw export.
with objects as (
    select line_id, if(json_valid(line) and regexp_matches(line, '^\s*\{'), line, null)::json as event
    from export_lines
)
select
    line_id,
    if(json_type(event, 'event_date') = 'VARCHAR', event ->> 'event_date', null) as event_date,
    if(
        regexp_full_match(event -> 'event_timestamp', '-?[0-9]+|"[0-9]+"'),
        try_cast(event ->> 'event_timestamp' as bigint),
        null
    ) as event_timestamp,
    if(json_type(event, 'event_name') = 'VARCHAR', event ->> 'event_name', null) as event_name,
    if(json_type(event, 'user_pseudo_id') = 'VARCHAR', event ->> 'user_pseudo_id', null) as user_pseudo_id,
    unnest(from_json(event, '{
        "event_params": [{"key": "VARCHAR", "value": {"string_value": "VARCHAR", "int_value": "BIGINT"}}],
        "session_traffic_source_last_click": {"source": "VARCHAR", "medium": "VARCHAR", "campaign": "VARCHAR"},
        "collected_traffic_source": {
            "manual_source": "VARCHAR", "manual_medium": "VARCHAR",
            "manual_campaign_name": "VARCHAR", "gclid": "VARCHAR"
        },
        "device": {"category": "VARCHAR"},
        "geo": {"country": "VARCHAR"}
    }')),
    case
        when event is null then 'unreadable'
        when event_timestamp is null then 'bad_timestamp'
        when try_strptime(event_date, '%Y%m%d') is null then 'bad_date'
        when not regexp_full_match(event_date, '[0-9]{8}') or event_date like '0000%' then 'bad_date'
        when event_name is null then 'no_name'
        else 'loaded'
    end as status
from objects
