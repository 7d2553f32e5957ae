with identities as {identity_anon},
latest_conversions as (
    select
        customer,
        first(source order by conversion_at desc, step) as first_touch_conversion_source,
        first(medium order by conversion_at desc, step) as first_touch_conversion_medium,
        first(source order by conversion_at desc, step desc) as last_touch_conversion_source,
        first(medium order by conversion_at desc, step desc) as last_touch_conversion_medium
    from {touches}
    group by customer
)
select identities.* exclude (user_pseudo_id), visits.* exclude (anon_id), latest_conversions.* exclude (customer)
from identities
join {visit_summaries} as visits on visits.anon_id is not distinct from identities.anon_id
left join latest_conversions on customer = identities.anon_id
