select user_pseudo_id as anon_id, user_pseudo_id, min(event_timestamp) first_seen_at, max(event_timestamp) last_seen_at
from {stage_events}
group by all
