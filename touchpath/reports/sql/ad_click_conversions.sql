select distinct on (conversion_id)
    conversion_id, touch.gclid, touch.campaign, activity_at as click_at, conversion_at, form_id
from {touches} as touch
join {conversions} on activity_id = conversion_id
where touch.gclid != '' and activity_at >= conversion_at - interval 2160 hours
order by step desc
