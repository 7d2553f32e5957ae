with latest as (
    select distinct on (cost_date, source, medium, campaign) *
    from campaign_costs
    order by reported_at desc, cost desc nulls last
),
paid as (
    select
        date_trunc('month', cost_date)::date as month, source, medium, campaign,
        ifnull(sum(cost), 0)::decimal(22, 2) as cost
    from latest
    group by all
)
select
    paid.*,
    count(session.ts) as sessions,
    ifnull(sum(session.linear_conversions), 0) as linear_conversions,
    paid.cost::double / nullif(sum(session.linear_conversions), 0) as cost_per_conversion
from paid
left join {attribution_by_session} as session
    on date_trunc('month', session.ts) = paid.month
    and session.source = paid.source
    and session.medium = paid.medium
    and session.campaign is not distinct from paid.campaign
group by paid.month, paid.source, paid.medium, paid.campaign, paid.cost
