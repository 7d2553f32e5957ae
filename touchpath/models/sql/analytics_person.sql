with identities as (
    select person_id as anon_id, user_pseudo_id, first_seen_at, last_seen_at
    from {identity_person}
    join {identity_anon} using (anon_id)
),
people as (
    select anon_id, count(*) as cookies, min(first_seen_at) as first_seen_at, max(last_seen_at) as last_seen_at
    from identities
    group by anon_id
)
select contact_id as person_id, account_id, people.* exclude (anon_id), visits.* exclude (anon_id)
from crm_contacts
join people on anon_id = contact_id
join {visit_summaries} as visits using (anon_id)
