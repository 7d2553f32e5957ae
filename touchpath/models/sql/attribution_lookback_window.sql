select * replace (1 / count(*) over (partition by conversion_id) as credit_weight)
from {attribution_linear}
where activity_at >= conversion_at - interval 720 hours
