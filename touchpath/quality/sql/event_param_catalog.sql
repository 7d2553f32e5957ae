with entries as (
    select event_name, entry.key as param_key, unnest(entry.value)
    from (select event_name, unnest(event_params) as entry from web_events)
    where entry is not null
)
select
    event_name,
    param_key,
    count(*) as entries,
    count(string_value) as string_values,
    count(int_value) as int_values,
    count(ifnull(float_value, double_value)) as float_values,
    count(*) filter (string_value is null and coalesce(int_value, float_value, double_value) is null) as empty_values,
    count(distinct string_value) as distinct_strings
from entries
group by all
