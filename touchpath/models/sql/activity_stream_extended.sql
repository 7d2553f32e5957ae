select
    activity_id, ts, customer, activity, customer as anonymous_customer_id, null::double as revenue_impact, link,
    if(
        activity = 'session_started',
        to_json(struct_pack(session_uid, source, medium, campaign, gclid, page_referrer)),
        to_json(struct_pack(session_uid, source, medium, campaign, gclid, form_id))
    )::varchar as feature_json,
    row_number() over history as activity_occurrence,
    lead(ts) over history as activity_repeated_at
from {web_activities}
window history as (partition by customer, activity order by ts, session_uid)
