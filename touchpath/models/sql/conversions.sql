select * from {web_activities} where activity = 'form_submitted'
