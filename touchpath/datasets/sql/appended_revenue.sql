-- The number and value of the "other" activities of each "own" one in a relation "pairs".
select
    own.activity_id,
    own.customer,
    own.ts,
    count(other.activity_id) as append_count,
    ifnull(sum(other.revenue_impact), 0) as revenue,
    max(other.revenue_impact) as max_revenue
from pairs
group by all
