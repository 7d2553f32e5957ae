select
    conversion_id, session_uid, customer, source, medium, campaign, activity_at, conversion_at,
    position_based as credit_weight
from {touches}
