select * from {activity_stream_extended} where activity = 'session_started'
