select * from {web_activities} where activity = 'session_started'
