with goals as (
    select * from {delivered_activities} where activity = 'deal_won' and revenue_impact is not null
),
visits as {sessions}
select
    source,
    medium,
    count(distinct conversion_id) as deals,
    sum(revenue_impact * first_touch) as first_touch_revenue,
    sum(revenue_impact * last_touch) as last_touch_revenue,
    sum(revenue_impact * linear) as linear_revenue,
    sum(revenue_impact * position_based) as position_based_revenue
from {weighted_touches}
join goals on activity_id = conversion_id
group by source, medium
