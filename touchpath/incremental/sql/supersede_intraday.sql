with events as (
    select
        user_pseudo_id,
        regexp_replace(shard, '^intraday_', '') as shard_day,
        starts_with(shard, 'intraday_') as intraday,
        bool_and(intraday) over (partition by shard_day) as provisional
    from web_events
)
select
    shard_day,
    provisional,
    count(*) filter (intraday = provisional) as rows_kept,
    count(*) filter (intraday != provisional) as rows_dropped,
    count(distinct user_pseudo_id) filter (intraday = provisional) as visitors
from events
group by all
