with visits as (
    select *, date_trunc('week', ts)::date as week from {sessions} where customer is not null
),
members as (
    select *, count(*) over (partition by cohort_week, medium) as cohort_size
    from (select distinct on (customer) customer, week as cohort_week, medium from visits order by ts, session_uid)
)
select
    cohort_week,
    members.medium,
    ((week - cohort_week) // 7)::int as week_number,
    cohort_size,
    count(distinct customer) as active_visitors,
    active_visitors / cohort_size as retention
from members
join visits using (customer)
group by cohort_week, members.medium, week_number, cohort_size
