with facts as (
    select * replace (ifnull(source, '(direct)') as source, ifnull(medium, '(none)') as medium) from {channel_facts}
)
select * from {channel_summaries}
