with roles as (
    select
        source, medium,
        bool_or(step = 1) as opens,
        bool_or(step < touches) as assists,
        bool_or(step = touches) as closes,
        count(*) = touches as has_all
    from {touches}
    group by source, medium, conversion_id, touches
)
select
    source,
    medium,
    count(*) filter (opens) as opened,
    count(*) filter (assists) as assisted,
    count(*) filter (closes) as closed,
    count(*) filter (has_all) as alone,
    assisted / nullif(closed, 0) as assist_ratio
from roles
group by source, medium
