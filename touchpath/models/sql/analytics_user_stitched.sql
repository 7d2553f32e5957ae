with identities as {identity_stitch},
people as (
    select anon_id, count(*) as cookies, min(first_seen_at) as first_seen_at, max(last_seen_at) as last_seen_at
    from identities
    group by anon_id
)
select * from people join {visit_summaries} using (anon_id)
