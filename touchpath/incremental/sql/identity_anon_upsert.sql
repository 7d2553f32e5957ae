with events as (
    select
        *,
        case
            when loaded_at < timestamptz '2024-03-01 00:00:00+00' then 1
            when loaded_at < timestamptz '2024-04-01 00:00:00+00' then 2
            else 3
        end as batch
    from {flat_events}
)
select
    user_pseudo_id as anon_id,
    min(event_timestamp) as first_seen_at,
    max(event_timestamp) as last_seen_at,
    min(batch) as inserted_in,
    greatest(
        first(batch order by event_timestamp, batch), first(batch order by event_timestamp desc, batch)
    ) as changed_in
from events
group by user_pseudo_id
