with events as {stage_events}
select distinct user_pseudo_id, form_id, event_timestamp as started_at
from events as start
anti join events as submit
    on submit.event_name = 'form_submit'
    and submit.user_pseudo_id = start.user_pseudo_id
    and submit.form_id is not distinct from start.form_id
    and submit.event_timestamp between start.event_timestamp and start.event_timestamp + interval 30 minutes
where event_name = 'form_start' and user_pseudo_id is not null
