with pairs as (
    select own, other
    from {timed_activities} as own
    left join {timed_activities} as other
        on other.customer = own.customer
        and other.activity = 'invoice_paid'
    where own.activity = 'trial_started'
)
select * from {appended_revenue}
