-- One copy of each activity from other systems.
select distinct * replace (make_timestamp(epoch_us(ts)) as ts) from activity_feed
