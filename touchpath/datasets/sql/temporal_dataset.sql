with others as (
    select customer, activity, ts, revenue_impact from {timed_activities} where activity != 'session_started'
    union all by name
    select customer, activity, ts from {sessions}
)
select
    own.activity_id as conversion_id,
    customer,
    own.ts as conversion_at,
    count(*) filter (other.activity = 'session_started' and other.ts < own.ts) as sessions_before,
    min(other.ts) filter (other.activity = 'webinar_attended' and other.ts < own.ts) as first_webinar_at,
    max(other.ts) filter (other.activity = 'email_opened' and other.ts < own.ts) as last_email_at,
    min(other.ts) filter (other.activity = 'demo_booked' and other.ts > own.ts) as next_demo_at,
    ifnull(sum(revenue_impact) filter (other.activity = 'invoice_paid' and other.ts > own.ts), 0) as revenue_after
from {conversions} as own
left join others as other using (customer)
where customer is not null
group by all
