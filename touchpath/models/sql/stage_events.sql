select
    event_date, event_timestamp, event_name, user_pseudo_id, ga_session_id, page_location, page_referrer,
    form_id, source, medium, campaign, gclid, device_category, country, session_uid
from {flat_events}
