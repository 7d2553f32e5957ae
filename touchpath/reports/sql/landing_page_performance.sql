select
    split_part(split_part(link, '?', 1), '#', 1) as page,
    count(*) as sessions,
    count(distinct credited.customer) as visitors,
    count(*) filter (session_uid in (select session_uid from {conversions})) as converting_sessions,
    converting_sessions / sessions as conversion_rate,
    sum(first_touch_conversions) as first_touch_conversions,
    sum(linear_conversions) as linear_conversions,
    rank() over (order by count(*) desc) as sessions_rank
from {attribution_by_session} as credited
join {sessions} using (session_uid)
group by page
