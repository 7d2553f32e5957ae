with facts as {channel_facts}
select * from {channel_summaries}
