-- The marketing events with their staged columns, and any further column of the input.
select
    * replace (valid_date as event_date, make_timestamp(event_timestamp) as event_timestamp),
    event_params[list_position(param_keys, 'ga_session_id')].value.int_value as ga_session_id,
    param_texts[list_position(param_keys, 'page_location')] as page_location,
    param_texts[list_position(param_keys, 'page_referrer')] as page_referrer,
    param_texts[list_position(param_keys, 'form_id')] as form_id,
    list_any_value(sources) as source,
    list_any_value(mediums) as medium,
    list_any_value(campaigns) as campaign,
    list_any_value([collected_traffic_source.gclid, param_texts[list_position(param_keys, 'gclid')]]) as gclid,
    device.category as device_category,
    geo.country as country,
    user_pseudo_id || '-' || ifnull(ga_session_id::varchar, 'no-session') as session_uid
from {marketing_events}
