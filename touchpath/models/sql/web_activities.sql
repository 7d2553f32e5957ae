-- The winning event of each session start, and of each other event name, session and instant.
select distinct on (event_name, session_uid, if(event_name = 'session_start', null, event_timestamp))
    md5(concat(session_uid, '-', epoch_us(event_timestamp))) as activity_id,
    event_timestamp as ts,
    user_pseudo_id as customer,
    case event_name
        when 'session_start' then 'session_started'
        when 'form_submit' then 'form_submitted'
        when 'form_start' then 'form_started'
        when 'generated_lead' then 'lead_generated'
        when 'file_download' then 'file_downloaded'
    end as activity,
    page_location as link,
    session_uid, source, medium, campaign, gclid, page_referrer, form_id
from {stage_events}
order by
    event_timestamp, source nulls last, medium nulls last, campaign nulls last, gclid nulls last,
    page_location nulls last, if(event_name = 'session_start', page_referrer, form_id) nulls last
