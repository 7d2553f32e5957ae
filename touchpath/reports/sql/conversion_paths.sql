with paths as (
    select customer, touches, string_agg(ifnull(medium, '(none)'), ' > ' order by step) as path
    from {touches}
    where step > touches - 5
    group by conversion_id, customer, touches
)
select
    path,
    count(*) as conversions,
    count(distinct customer) as converters,
    avg(touches) as avg_touches,
    count(*) / (select count(*) from paths) as share
from paths
group by path
