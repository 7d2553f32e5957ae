select
    model,
    column_name,
    test,
    if(test = 'not_null', ifnull(sum(occurrences), 0), count(occurrences))::bigint as failures,
    failures = 0 as passed
from {declared_tests}
left join {data_test_failures} using (model, column_name, test)
group by model, column_name, test
