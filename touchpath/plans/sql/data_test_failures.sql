select model, column_name, test, value, occurrences
from {declared_tests}
join {tested_values} using (model, column_name)
where case test
    when 'unique' then value is not null and occurrences > 1
    when 'not_null' then value is null
    when 'accepted_values' then value not in ('session_started', 'form_submitted')
end
