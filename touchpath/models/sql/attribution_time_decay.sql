with aged as (
    select *, epoch_us(max(activity_at) over (partition by conversion_id)) - epoch_us(activity_at) as age
    from {attribution_linear}
),
weighed as (
    select * exclude (age) replace (pow(0.5, age / epoch_us(interval 168 hours)) as credit_weight) from aged
)
select * replace (credit_weight / sum(credit_weight) over (partition by conversion_id) as credit_weight)
from weighed
