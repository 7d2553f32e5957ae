select shard, event_date, event_timestamp, event_name, user_pseudo_id, fault
from (
    select
        *,
        unnest([
            'event_date', 'ga_session_id', 'page_location', 'page_referrer', 'form_id',
            'source', 'medium', 'campaign', 'gclid'
        ]) as fault
    from {marketing_events}
)
where if(fault = 'event_date', valid_date is null, len(list_filter(param_keys, lambda key: key = fault)) > 1)
