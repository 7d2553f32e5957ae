-- Every value of every column that has a data test, as text.
with stream as {activity_stream},
visitors as {identity_anon},
tested(model, column_name, value) as (
    select 'identity_anon', 'anon_id', anon_id from visitors
    union all select 'identity_anon', 'user_pseudo_id', user_pseudo_id from visitors
    union all select 'activity_' || activity, 'activity_id', activity_id from stream
    union all select 'activity_' || activity, 'ts', ts::varchar from stream
    union all select 'activity_stream', 'activity_id', activity_id from stream
    union all select 'activity_stream', 'ts', ts::varchar from stream
    union all select 'activity_stream', 'activity', activity from stream
    union all select 'attribution_first_touch', 'conversion_id', conversion_id from {attribution_first_touch}
    union all select 'attribution_last_touch', 'conversion_id', conversion_id from {attribution_last_touch}
    union all select 'attribution_linear', 'conversion_id', conversion_id from {attribution_linear}
    union all select 'attribution_position_based', 'conversion_id', conversion_id from {attribution_position_based}
    union all select 'analytics_user', 'anon_id', anon_id from {analytics_user}
)
select model, column_name, value, count(*) as occurrences from tested group by all
