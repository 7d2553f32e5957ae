with stored as (
    with web_events as {first_load},
    cookie_links as (select * from cookie_links where linked_at < timestamptz '2024-04-01 00:00:00+00')
    select user_pseudo_id, anon_id as previous_anon_id from {identity_stitch}
)
select
    user_pseudo_id,
    anon_id,
    previous_anon_id,
    case previous_anon_id = anon_id when true then 'unchanged' when false then 'relabelled' else 'new' end as change
from {identity_stitch}
left join stored using (user_pseudo_id)
