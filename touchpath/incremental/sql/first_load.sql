select * from web_events where loaded_at < timestamptz '2024-04-01 00:00:00+00'
