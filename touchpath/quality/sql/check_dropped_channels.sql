select source, medium, count(*) conversions, count(distinct customer) converters, min(ts) first_at, max(ts) last_at
from {conversions} as conversion
anti join {sessions} as session
    on session.source is not distinct from conversion.source and session.medium is not distinct from conversion.medium
group by all
