-- The raw events that staging keeps, with the candidates for each traffic field in order of trust.
select
    *,
    list_transform(event_params, lambda entry: entry.key) as param_keys,
    list_transform(event_params, lambda entry: entry.value.string_value) as param_texts,
    [
        nullif(session_traffic_source_last_click.source, '(not set)'),
        collected_traffic_source.manual_source,
        param_texts[list_position(param_keys, 'source')]
    ] as sources,
    [
        nullif(session_traffic_source_last_click.medium, '(not set)'),
        collected_traffic_source.manual_medium,
        param_texts[list_position(param_keys, 'medium')]
    ] as mediums,
    [
        nullif(session_traffic_source_last_click.campaign, '(not set)'),
        collected_traffic_source.manual_campaign_name,
        param_texts[list_position(param_keys, 'campaign')]
    ] as campaigns,
    if(
        regexp_full_match(event_date, '[0-9]{8}') and event_date not like '0000%',
        try_strptime(event_date, '%Y%m%d')::date,
        null
    ) as valid_date
from web_events
where list_contains(['session_start', 'form_submit', 'form_start', 'generated_lead', 'file_download'], event_name)
