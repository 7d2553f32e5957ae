with typed(model, column_name, column_type) as (
    select 'stage_events', #1, #2 from (describe from {stage_events})
    union all select 'identity_anon', #1, #2 from (describe from {identity_anon})
    union all select 'identity_person', #1, #2 from (describe from {identity_person})
    union all select 'identity_account', #1, #2 from (describe from {identity_account})
    union all select 'activity_session_started', #1, #2 from (describe from {activity_session_started})
    union all select 'activity_form_submitted', #1, #2 from (describe from {activity_form_submitted})
    union all select 'activity_stream', #1, #2 from (describe from {activity_stream})
    union all select 'attribution_first_touch', #1, #2 from (describe from {attribution_first_touch})
    union all select 'attribution_last_touch', #1, #2 from (describe from {attribution_last_touch})
    union all select 'attribution_linear', #1, #2 from (describe from {attribution_linear})
    union all select 'attribution_position_based', #1, #2 from (describe from {attribution_position_based})
    union all select 'analytics_user', #1, #2 from (describe from {analytics_user})
    union all select 'analytics_marketing', #1, #2 from (describe from {analytics_marketing})
),
-- Without a CRM the person and account tables have no rows, and so no values.
filled(model, column_name, known) as (
    select 'stage_events', *
    from (unpivot (select count(columns(*)) from {stage_events}) on *)
    union all select 'identity_anon', *
    from (unpivot (select count(columns(*)) from {identity_anon}) on *)
    union all select 'activity_session_started', *
    from (unpivot (select count(columns(*)) from {activity_session_started}) on *)
    union all select 'activity_form_submitted', *
    from (unpivot (select count(columns(*)) from {activity_form_submitted}) on *)
    union all select 'activity_stream', *
    from (unpivot (select count(columns(*)) from {activity_stream}) on *)
    union all select 'attribution_first_touch', *
    from (unpivot (select count(columns(*)) from {attribution_first_touch}) on *)
    union all select 'attribution_last_touch', *
    from (unpivot (select count(columns(*)) from {attribution_last_touch}) on *)
    union all select 'attribution_linear', *
    from (unpivot (select count(columns(*)) from {attribution_linear}) on *)
    union all select 'attribution_position_based', *
    from (unpivot (select count(columns(*)) from {attribution_position_based}) on *)
    union all select 'analytics_user', *
    from (unpivot (select count(columns(*)) from {analytics_user}) on *)
    union all select 'analytics_marketing', *
    from (unpivot (select count(columns(*)) from {analytics_marketing}) on *)
)
select
    layer,
    model,
    column_name,
    replace(lower(split_part(column_type, ' ', 1)), 'varchar', 'string') as data_type,
    row_count,
    row_count - ifnull(known, 0) as null_count
from typed
join {full_build} using (model)
left join filled using (model, column_name)
