with events as (
    select *, min(event_timestamp) filter (event_name = 'form_start') over attempt as started_at
    from {stage_events}
    where event_name in ('form_start', 'form_submit', 'generated_lead') and session_uid is not null
    window attempt as (partition by session_uid, form_id)
),
followed as (
    select
        *,
        min(event_timestamp) filter (event_name = 'form_submit' and event_timestamp >= started_at)
            over (partition by session_uid, form_id) as submitted_at
    from events
)
select
    form_id,
    count(distinct session_uid) filter (started_at is not null) as started,
    count(distinct session_uid) filter (submitted_at is not null) as submitted,
    count(distinct session_uid) filter (event_name = 'generated_lead' and event_timestamp >= submitted_at) as leads,
    count(distinct session_uid) filter (event_name = 'form_submit' and submitted_at is null) submitted_without_start,
    submitted / nullif(started, 0) as completion_rate
from followed
group by form_id
