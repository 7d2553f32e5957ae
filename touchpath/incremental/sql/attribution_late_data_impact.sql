with early as (
    with web_events as (
        select * from web_events where epoch_us(loaded_at) - event_timestamp <= epoch_us(interval 48 hours)
    )
    select conversion_id, session_uid as early_session_uid, source as early_source, medium as early_medium
    from {attribution_last_touch}
)
select
    conversion_id, customer, conversion_at,
    if(early_session_uid is null, 'added', 'moved') as change,
    early_session_uid, early_source, early_medium,
    session_uid as final_session_uid, source as final_source, medium as final_medium
from {attribution_last_touch}
left join early using (conversion_id)
where (early_session_uid, early_source, early_medium) is distinct from (session_uid, source, medium)
