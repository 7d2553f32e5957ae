select
    session.session_uid, session.customer, session.ts, session.source, session.medium, session.campaign,
    count(conversion_id) as conversions_touched,
    ifnull(sum(first_touch), 0) as first_touch_conversions,
    ifnull(sum(last_touch), 0) as last_touch_conversions,
    ifnull(sum(linear), 0) as linear_conversions,
    ifnull(sum(position_based), 0) as position_based_conversions
from {sessions} as session
left join {touches} using (session_uid)
group by all
