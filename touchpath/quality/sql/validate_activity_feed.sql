select
    activity_id,
    activity,
    count(*) as copies,
    case
        when ts is null then 'no_ts'
        when activity is null then 'no_activity'
        when activity not in (
            'email_opened', 'email_clicked', 'webinar_attended', 'demo_booked', 'trial_started',
            'deal_won', 'invoice_paid', 'refund_issued', 'ticket_opened'
        ) then 'unknown_activity'
        when not (json_valid(feature_json) and regexp_matches(feature_json, '^\s*\{')) then 'bad_features'
        else 'ok'
    end as status
from activity_feed
group by all
