with pairs as (
    select own, other
    from {timed_activities} as own
    left join {timed_activities} as other
        on other.customer = own.customer
        and other.activity = 'email_clicked'
        and other.ts > own.ts and (other.ts <= own.next_at or own.next_at is null)
    where own.activity = 'email_opened'
)
select * from {first_and_last_appended}
