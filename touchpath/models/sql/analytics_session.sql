select
    session_uid, session.customer, session.ts as started_at, session.source, session.medium, session.campaign,
    session.link,
    max(done.ts) as last_active_at,
    count(*) filter (done.activity = 'form_started') as form_starts,
    count(*) filter (done.activity = 'form_submitted') as conversions,
    count(*) filter (done.activity = 'lead_generated') as leads,
    count(*) filter (done.activity = 'file_downloaded') as downloads
from {sessions} as session
join {web_activities} as done using (session_uid)
group by all
