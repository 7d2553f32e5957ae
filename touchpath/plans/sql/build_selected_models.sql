with stale as (
    with web_events as {first_load}
    select anon_id, first_touch_conversion_source, first_touch_conversion_medium from {analytics_user}
)
select fresh.* replace (
    stale.first_touch_conversion_source as first_touch_conversion_source,
    stale.first_touch_conversion_medium as first_touch_conversion_medium
)
from {analytics_user} as fresh
left join stale on stale.anon_id = fresh.anon_id
