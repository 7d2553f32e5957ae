with sizes(layer, model, row_count) as (
    select 'staging', 'stage_events', count(*) from {stage_events}
    union all select 'identity', 'identity_anon', count(*) from {identity_anon}
    union all select 'identity', 'identity_person', 0
    union all select 'identity', 'identity_account', 0
    union all select 'activity', 'activity_session_started', count(*) from {activity_session_started}
    union all select 'activity', 'activity_form_submitted', count(*) from {activity_form_submitted}
    union all select 'activity', 'activity_stream', count(*) from {activity_stream}
    union all select 'attribution', 'attribution_first_touch', count(*) from {attribution_first_touch}
    union all select 'attribution', 'attribution_last_touch', count(*) from {attribution_last_touch}
    union all select 'attribution', 'attribution_linear', count(*) from {attribution_linear}
    union all select 'attribution', 'attribution_position_based', count(*) from {attribution_position_based}
    union all select 'analytics', 'analytics_user', count(*) from {analytics_user}
    union all select 'analytics', 'analytics_marketing', count(*) from {analytics_marketing}
)
select layer, model, row_count, count(*) filter (not passed) as failed_tests
from sizes
left join {data_tests} using (model)
group by all
