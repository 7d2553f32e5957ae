with assigned as (
    select distinct on (credit.session_uid) credit.*
    from {attribution_linear} as credit
    join {conversions} as conversion on conversion.activity_id = credit.conversion_id
    order by conversion.ts, conversion.session_uid
)
select * replace (1 / count(*) over (partition by conversion_id) as credit_weight) from assigned
