with distinct_rows as (
    select shard, count(*) as distinct_count from (select distinct * exclude (loaded_at) from web_events) group by shard
),
staged as (
    select shard, count(*) as staged_count from {marketing_events} group by shard
)
select
    shard,
    count(*) as row_count,
    count(*) - distinct_count as repeated_rows,
    ifnull(staged_count, 0) as staged_rows,
    count(*) - count(user_pseudo_id) as no_visitor_rows,
    count(*) filter (epoch_us(loaded_at) - event_timestamp > epoch_us(interval 72 hours)) as late_rows,
    count(*) filter (event_date != regexp_replace(shard, '^intraday_', '')) as wrong_day_rows,
    make_timestamp(min(event_timestamp)) as first_event_at,
    make_timestamp(max(event_timestamp)) as last_event_at
from web_events
join distinct_rows using (shard)
left join staged using (shard)
group by shard, distinct_count, staged_count
