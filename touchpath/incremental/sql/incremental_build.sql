with stored as (
    with web_events as {first_load}
    select source, medium, total_sessions as sessions_before, linear_conversions as linear_conversions_before
    from {analytics_marketing}
)
select
    source,
    medium,
    ifnull(max(sessions_before), 0) as sessions_before,
    ifnull(max(total_sessions), 0) as total_sessions,
    ifnull(max(linear_conversions_before), 0) as linear_conversions_before,
    ifnull(max(first_touch_conversions), 0) as first_touch_conversions,
    ifnull(max(last_touch_conversions), 0) as last_touch_conversions,
    ifnull(max(linear_conversions), 0) as linear_conversions,
    ifnull(max(position_based_conversions), 0) as position_based_conversions
from (select * from stored union all by name select * from {analytics_marketing})
group by source, medium
