with stored as (
    with web_events as {first_load}
    select * from {activity_stream}
),
merged as {activity_stream},
changes as (
    select *, 'inserted' as change from merged anti join stored using (activity, activity_id)
    union all
    select *, 'deleted' from stored anti join merged using (activity, activity_id)
    union all
    select *, 'updated' from (from merged except from stored) semi join stored using (activity, activity_id)
    union all
    select *, 'unchanged' from (from merged intersect from stored)
)
select activity, activity_id, ts, customer, activity_occurrence, activity_repeated_at, change from changes
