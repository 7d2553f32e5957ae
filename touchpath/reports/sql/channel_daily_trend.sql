with facts as (
    select ts::date as day, source, medium, 1 as sessions, 0 as linear from {sessions}
    union all
    select conversion_at::date, source, medium, 0, linear from {touches}
),
days as (
    select day, source, medium, sum(sessions)::bigint as sessions, sum(linear) as linear_conversions
    from facts
    group by all
)
select
    *,
    (sum(sessions) over trailing_week)::bigint as sessions_7d,
    sum(linear_conversions) over trailing_week as linear_conversions_7d
from days
window trailing_week as (partition by source, medium order by day range interval 6 days preceding)
