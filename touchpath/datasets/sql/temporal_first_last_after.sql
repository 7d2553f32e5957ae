with pairs as (
    select own, other
    from {timed_activities} as own
    left join {timed_activities} as other
        on other.customer = own.customer
        and other.activity = 'demo_booked'
        and other.ts > own.ts
    where own.activity = 'email_clicked'
)
select * from {first_and_last_appended}
