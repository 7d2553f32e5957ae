select * from {activity_stream}
union all by name
select *, row_number() over history as activity_occurrence, lead(ts) over history as activity_repeated_at
from {delivered_activities}
where ts is not null and activity not in ('session_started', 'form_submitted')
window history as (partition by customer, activity order by ts, activity_id)
