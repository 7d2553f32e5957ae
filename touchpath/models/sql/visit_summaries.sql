-- The counts and the first and last known channel of each anon_id in a relation "identities".
select
    anon_id,
    count(*) filter (activity = 'session_started') as num_sessions,
    count(*) filter (activity = 'form_submitted') as total_conversions,
    any_value(source order by ts, session_uid) filter (activity = 'session_started') as first_touch_source,
    any_value(medium order by ts, session_uid) filter (activity = 'session_started') as first_touch_medium,
    any_value(source order by ts desc, session_uid desc) filter (activity = 'session_started') as last_touch_source,
    any_value(medium order by ts desc, session_uid desc) filter (activity = 'session_started') as last_touch_medium
from identities
left join {web_activities} on customer = user_pseudo_id
group by anon_id
