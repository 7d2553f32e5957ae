select activity, activity_id, ts, customer, link, session_uid, source, medium, campaign
from {web_activities}
where activity in ('session_started', 'form_submitted')
