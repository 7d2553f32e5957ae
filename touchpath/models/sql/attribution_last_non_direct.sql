select distinct on (conversion_id) * replace (1::double as credit_weight)
from {attribution_linear}
order by ifnull(source, '(direct)') = '(direct)', activity_at desc, session_uid desc
