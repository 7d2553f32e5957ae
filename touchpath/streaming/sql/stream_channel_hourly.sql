select
    date_trunc('hour', event_timestamp) as hour_start,
    source,
    medium,
    count(*) filter (event_name = 'session_start') as session_starts,
    count(*) filter (event_name = 'form_submit') as form_submits
from (select distinct event_name, session_uid, event_timestamp, source, medium from {stage_events})
where event_name in ('session_start', 'form_submit')
group by all
