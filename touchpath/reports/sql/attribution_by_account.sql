select
    account_id, account_name, source, medium,
    sum(first_touch) as first_touch_conversions,
    sum(last_touch) as last_touch_conversions,
    sum(linear) as linear_conversions,
    sum(position_based) as position_based_conversions,
    count(distinct customer) as converters
from {account_visitors}
join {touches} using (customer)
group by all
