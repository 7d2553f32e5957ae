with pairs as (
    select own, other
    from {timed_activities} as own
    left join {timed_activities} as other
        on other.customer = own.customer
        and other.activity = 'invoice_paid'
        and other.ts > own.ts and other.ts <= own.ts + interval 720 hours
    where own.activity = 'email_clicked'
)
select * from {appended_revenue}
