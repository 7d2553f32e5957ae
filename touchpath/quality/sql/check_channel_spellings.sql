with spellings as (
    select field, spelling, count(*) as sessions
    from (unpivot (select source, medium, campaign from {sessions}) on columns(*) into name field value spelling)
    group by all
)
select
    *,
    first(spelling) over alike as usual_spelling,
    first(sessions) over alike as usual_sessions
from spellings
window alike as (partition by field, lower(trim(spelling, ' ')) order by sessions desc, spelling)
qualify spelling != usual_spelling
