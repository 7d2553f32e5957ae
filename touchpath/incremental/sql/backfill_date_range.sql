select
    regexp_replace(shard, '^intraday_', '') as shard_day,
    event_name,
    count(*) as events,
    count(distinct user_pseudo_id) as visitors,
    shard_day between '20240318' and '20240331' as backfilled
from {marketing_events}
where backfilled or loaded_at < timestamptz '2024-04-01 00:00:00+00'
group by shard_day, event_name
