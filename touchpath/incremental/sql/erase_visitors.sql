with expired as (
    select user_pseudo_id from {identity_anon} where last_seen_at < timestamp '2024-02-01'
),
remaining as (select * from web_events anti join expired using (user_pseudo_id)),
erased as (
    with web_events as (select * from remaining)
    select
        model,
        row_count,
        case
            when layer = 'attribution' then (select count(*) from {attribution_first_touch})
            when model = 'analytics_marketing'
                then (select ifnull(sum(linear_conversions), 0) from {analytics_marketing})
        end as credit
    from {full_build}
)
select layer, model, built.row_count as rows_before, erased.row_count as rows_after, credit::double as credit_after
from {full_build} as built
join erased using (model)
