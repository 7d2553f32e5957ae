-- The sessions and conversions with their person as the customer.
select activities.* replace (anon_id as customer), activities.customer as cookie
from {web_activities} as activities
left join {identity_stitch} on user_pseudo_id = activities.customer
where activity in ('session_started', 'form_submitted')
