-- The first and last "other" activity of each "own" one in a relation "pairs".
select
    own.activity_id,
    own.customer,
    own.ts,
    first(other.activity_id order by other.ts, other.activity_id) as first_id,
    min(other.ts) as first_at,
    last(other.activity_id order by other.ts, other.activity_id) as last_id,
    max(other.ts) as last_at
from pairs
group by all
