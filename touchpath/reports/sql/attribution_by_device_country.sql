with places as (
    select session_uid, min(device_category) as device_category, min(country) as country
    from {stage_events}
    where event_name = 'session_start'
    group by session_uid
)
select
    ['both', 'device', 'country', 'total'][1 + grouping(device_category, country)] as level,
    device_category,
    country,
    count(*) as sessions,
    sum(position_based_conversions) as credit,
    count(distinct customer) filter (conversions_touched > 0) as converters
from {attribution_by_session}
join places using (session_uid)
group by cube (device_category, country)
having sessions > 0
