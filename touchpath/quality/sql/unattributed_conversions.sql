with arrivals as (
    select customer, min(ts) as first_session_at from {sessions} group by customer
)
select
    activity_id as conversion_id, customer, ts as conversion_at, source, medium,
    case
        when customer is null then 'no_customer'
        when first_session_at is null then 'no_session'
        when first_session_at = ts then 'same_instant'
        else 'later_sessions_only'
    end as reason
from {conversions}
left join arrivals using (customer)
where activity_id not in (select conversion_id from {touches})
