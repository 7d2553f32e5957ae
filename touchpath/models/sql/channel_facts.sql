-- Everything that counts for a channel: its sessions, its own conversions and its touches.
select source, medium, customer, activity from {web_activities}
union all by name
select source, medium, customer, first_touch, last_touch, linear, position_based from {touches}
