select
    user_pseudo_id as anon_id,
    min(event_timestamp) as first_seen_at,
    max(event_timestamp) as last_seen_at,
    count(distinct session_uid) filter (event_name = 'session_start') as num_sessions,
    count(distinct (session_uid, event_timestamp)) filter (event_name = 'form_submit') as total_conversions,
    any_value(source order by event_timestamp desc, source) as latest_source
from {stage_events}
where user_pseudo_id is not null
group by user_pseudo_id
