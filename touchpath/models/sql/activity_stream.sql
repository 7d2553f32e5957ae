select * from {activity_stream_extended} where activity in ('session_started', 'form_submitted')
