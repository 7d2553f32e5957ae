with campaigns as (
    select
        source, medium, campaign,
        count(*) as sessions,
        sum(first_touch_conversions) as first_touch_conversions,
        sum(last_touch_conversions) as last_touch_conversions,
        sum(linear_conversions) as linear_conversions,
        sum(position_based_conversions) as position_based_conversions,
        count(distinct customer) filter (conversions_touched > 0) as converters
    from {attribution_by_session}
    group by source, medium, campaign
)
select *, rank() over (partition by source, medium order by last_touch_conversions desc) as last_touch_rank
from campaigns
