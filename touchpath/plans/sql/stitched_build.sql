with cookie_links as (select * from cookie_links where link_type is distinct from 'shared_link'),
stitched as {identity_stitch},
cookies as (select user_pseudo_id, stitched.anon_id from {identity_anon} left join stitched using (user_pseudo_id)),
people as (
    select distinct person_id, cookies.anon_id
    from {identity_person} as matches join cookies on user_pseudo_id = matches.anon_id
),
activities as (
    select activities.* replace (anon_id as customer)
    from {web_activities} as activities left join cookies on user_pseudo_id = activities.customer
    where activity in ('session_started', 'form_submitted')
),
goals as (select * from activities where activity = 'form_submitted'),
visits as (select * from activities where activity = 'session_started'),
credit as {weighted_touches},
facts as (
    select source, medium, customer, activity from activities
    union all by name
    select source, medium, customer, first_touch, last_touch, linear, position_based from credit
),
sizes(model, row_count, identities) as (
    select 'stage_events', count(*), null from {stage_events}
    union all select 'identity_anon', count(*), count(distinct anon_id) from cookies
    union all select 'identity_person', count(*), count(distinct anon_id) from people
    union all select 'identity_account', count(*), null from {identity_account}
    union all select 'activity_session_started', count(*), count(distinct customer) from visits
    union all select 'activity_form_submitted', count(*), count(distinct customer) from goals
    union all select 'activity_stream', count(*), count(distinct customer) from activities
    union all select 'attribution_first_touch', count(*), count(distinct customer) from credit where step = 1
    union all select 'attribution_last_touch', count(*), count(distinct customer) from credit where step = touches
    union all select 'attribution_linear', count(*), count(distinct customer) from credit
    union all select 'attribution_position_based', count(*), count(distinct customer) from credit
    union all select 'analytics_user', count(*), count(anon_id) from (select distinct anon_id from cookies)
    union all select 'analytics_marketing', count(*), ifnull(sum(linear_unique_converters), 0) from {channel_summaries}
)
-- Stitching changes no tested column but anon_id, which merged cookies repeat.
select
    layer,
    model,
    sizes.row_count,
    failed_tests + (model = 'identity_anon' and identities < (select count(anon_id) from cookies))::int as failed_tests,
    identities::bigint as identities
from sizes
join {full_build} using (model)
