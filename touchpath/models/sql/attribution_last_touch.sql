select
    conversion_id, session_uid, customer, source, medium, campaign, activity_at, conversion_at,
    last_touch as credit_weight
from {touches}
where step = touches
