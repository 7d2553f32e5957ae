with activities as (
    select * from {web_activities} join {identity_stitch} on user_pseudo_id = customer
),
journeys as (
    select
        goal.activity_id as conversion_id,
        anon_id,
        goal.ts as conversion_at,
        goal.customer as cookie,
        list(touch order by touch.ts, touch.session_uid) as path
    from activities as goal
    join activities as touch using (anon_id)
    where goal.activity = 'form_submitted' and touch.activity = 'session_started' and touch.ts < goal.ts
    group by all
)
select
    conversion_id, anon_id, conversion_at, len(path) as touches,
    path[1].session_uid as first_session_uid, path[1].source as first_source, path[1].medium as first_medium,
    path[-1].session_uid as last_session_uid, path[-1].source as last_source, path[-1].medium as last_medium,
    path[-1].customer != cookie as other_cookie
from journeys
