with lines as {parsed_lines}
select
    line_id, status, try_strptime(event_date, '%Y%m%d')::date as event_date, event_timestamp, event_name,
    user_pseudo_id,
    ifnull(len(event_params), 0) as param_count,
    list_filter(event_params, lambda entry: entry.key = 'ga_session_id')[1].value.int_value as ga_session_id
from lines
where status = 'loaded'
union all by name
select line_id, status from lines where status != 'loaded'
