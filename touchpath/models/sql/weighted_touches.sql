-- Each row of a relation "goals" with its customer's earlier rows of "visits", weighed by the standard models.
select
    goals.activity_id as conversion_id,
    visits.session_uid, visits.customer, visits.source, visits.medium, visits.campaign, visits.gclid,
    visits.ts as activity_at,
    goals.ts as conversion_at,
    row_number() over (partition by goals.activity_id order by visits.ts, visits.session_uid) as step,
    count(*) over (partition by goals.activity_id) as touches,
    (step = 1)::double as first_touch,
    (step = touches)::double as last_touch,
    1 / touches as linear,
    case when touches < 3 then linear when step in (1, touches) then 0.4 else 0.2 / (touches - 2) end position_based
from goals
join visits on visits.customer = goals.customer and visits.ts < goals.ts
