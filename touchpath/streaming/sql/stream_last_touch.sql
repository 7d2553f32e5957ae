select * from {attribution_last_touch}
