with events as (
    select distinct user_pseudo_id, event_name, make_timestamp(event_timestamp) as ts
    from web_events
    where user_pseudo_id is not null
),
paused as (
    select *, ts > lag(ts) over (partition by user_pseudo_id order by ts) + interval 30 minutes as after_pause
    from events
),
numbered as (
    select *, count(*) filter (after_pause) over (partition by user_pseudo_id order by ts) as visit from paused
)
select
    user_pseudo_id,
    min(ts) as started_at,
    max(ts) as ended_at,
    count(*) as events,
    bool_or(event_name = 'form_submit') as converted
from numbered
group by user_pseudo_id, visit
