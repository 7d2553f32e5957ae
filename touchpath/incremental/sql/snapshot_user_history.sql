with snapshots as (
    (
        with web_events as (select * from web_events where loaded_at < timestamptz '2024-03-01 00:00:00+00')
        select 1 as run, * from {analytics_user}
    )
    union all (with web_events as {first_load} select 2, * from {analytics_user})
    union all select 3, * from {analytics_user}
),
versions as (
    select
        anon_id,
        run,
        struct_pack(
            total_conversions, first_touch_source, first_touch_medium, last_touch_source, last_touch_medium
        ) as tracked
    from snapshots
    where anon_id is not null
    qualify tracked is distinct from lag(tracked) over (partition by anon_id order by run)
)
select anon_id, run as valid_from_run, lead(run) over (partition by anon_id order by run) as valid_to_run, tracked.*
from versions
