with activities as {stitched_activities},
goals as (select * from activities where activity = 'form_submitted'),
visits as (select * from activities where activity = 'session_started'),
facts as (
    select source, medium, customer, activity from activities
    union all by name
    select source, medium, customer, first_touch, last_touch, linear, position_based from {weighted_touches}
)
select * from {channel_summaries}
