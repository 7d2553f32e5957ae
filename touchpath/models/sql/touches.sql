-- Each conversion with each of its touches.
with goals as {conversions},
visits as {sessions}
select * from {weighted_touches}
