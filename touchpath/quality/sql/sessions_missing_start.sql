select
    session_uid,
    min(user_pseudo_id) as customer,
    min(event_timestamp) as started_at,
    count(distinct (event_name, event_timestamp)) as events,
    count(distinct event_timestamp) filter (event_name = 'form_submit') as conversions,
    first(source order by event_timestamp, source nulls last) as source,
    first(medium order by event_timestamp, source nulls last, medium nulls last) as medium
from {stage_events}
where session_uid is not null
group by session_uid
having not bool_or(event_name = 'session_start')
