-- The delivered activities that have a customer and a time, with the time of the next one of their kind.
select *, lead(ts) over (partition by customer, activity order by ts, activity_id) as next_at
from {delivered_activities}
where customer is not null and ts is not null
