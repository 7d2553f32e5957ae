-- The channel mart of a relation "facts".
select
    source,
    medium,
    count(*) filter (activity = 'session_started') as total_sessions,
    count(*) filter (activity = 'form_submitted') as total_conversions,
    count(distinct customer) filter (activity = 'form_submitted') as total_unique_converters,
    ifnull(sum(first_touch), 0) as first_touch_conversions,
    count(distinct customer) filter (first_touch > 0) as first_touch_unique_converters,
    ifnull(sum(last_touch), 0) as last_touch_conversions,
    count(distinct customer) filter (last_touch > 0) as last_touch_unique_converters,
    ifnull(sum(linear), 0) as linear_conversions,
    count(distinct customer) filter (linear > 0) as linear_unique_converters,
    ifnull(sum(position_based), 0) as position_based_conversions,
    count(distinct customer) filter (position_based > 0) as position_based_unique_converters
from facts
group by source, medium
having total_sessions > 0
