select
    stream.* replace (
        stitched.customer as customer,
        row_number() over history as activity_occurrence,
        lead(stream.ts) over history as activity_repeated_at
    )
from {activity_stream} as stream
join {stitched_activities} as stitched using (activity, activity_id)
window history as (partition by stitched.customer, activity order by stream.ts, session_uid)
