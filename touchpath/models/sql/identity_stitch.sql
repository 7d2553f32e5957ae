with recursive links as (
    select user_pseudo_id as one, linked_pseudo_id as other
    from cookie_links
    where user_pseudo_id != '' and linked_pseudo_id != ''
    union
    select user_pseudo_id, min(user_pseudo_id) over (partition by user_id)
    from web_events
    where user_pseudo_id != '' and user_id != ''
),
edges as (
    select one, other from links union select other, one from links
),
-- The smallest cookie of a group has no smaller neighbour, so walks need only start from such cookies.
reached(start, cookie) as (
    select one, one from edges group by one having one <= min(other)
    union
    select start, other from reached join edges on one = cookie
),
groups as (
    select cookie as user_pseudo_id, min(start) as smallest from reached group by cookie
)
select
    user_pseudo_id,
    ifnull(smallest, user_pseudo_id) as anon_id,
    first_seen_at,
    last_seen_at,
    count(*) over (partition by ifnull(smallest, user_pseudo_id)) as group_size
from {identity_anon}
left join groups using (user_pseudo_id)
where user_pseudo_id is not null
