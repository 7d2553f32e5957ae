select * from {activity_stream_extended} where activity = 'form_submitted'
