with bags as (
    select *, if(json_valid(feature_json) and regexp_matches(feature_json, '^\s*\{'), feature_json, null)::json as bag
    from {delivered_activities}
)
select
    activity_id,
    activity,
    bag is not null as readable,
    if(json_type(bag, 'campaign') in ('OBJECT', 'ARRAY'), null, bag ->> 'campaign') as campaign,
    if(json_type(bag, 'plan') in ('OBJECT', 'ARRAY'), null, bag ->> 'plan') as plan,
    if(regexp_full_match(bag -> 'seats', '-?[0-9]+|"[0-9]+"'), try_cast(bag ->> 'seats' as bigint), null) as seats
from bags
