with credit as (
    select 'attribution_first_touch' as model, * from {attribution_first_touch}
    union all select 'attribution_last_touch', * from {attribution_last_touch}
    union all select 'attribution_linear', * from {attribution_linear}
    union all select 'attribution_position_based', * from {attribution_position_based}
),
sums as (
    select model, count(*) as touches, sum(credit_weight) as credit from credit group by model, conversion_id
),
models as (
    select 'attribution_' || unnest(['first_touch', 'last_touch', 'linear', 'position_based']) as model
)
select
    model,
    ifnull(sum(touches), 0)::bigint as credit_rows,
    count(touches) as conversions,
    ifnull(max(touches), 0) as max_rows,
    ifnull(sum(credit), 0) as total_credit,
    count(*) filter (abs(credit - 1) > 1e-9) as violations
from models
left join sums using (model)
group by model
