with fields as (
    select event_name, unnest(['source', 'medium', 'campaign']) field, unnest([sources, mediums, campaigns]) candidates
    from {marketing_events}
)
select
    event_name,
    field,
    case
        when candidates[1] is not null then 'last_click'
        when candidates[2] is not null then 'collected'
        when candidates[3] is not null then 'parameter'
        else 'none'
    end as tier,
    count(*) as events,
    count(*) filter (list_unique(candidates) > 1) as conflicts
from fields
group by all
