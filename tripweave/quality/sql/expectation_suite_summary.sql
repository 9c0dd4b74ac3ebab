-- uses: expectation_results
SELECT suite,
    count(*) FILTER (success) AS passed,
    count(*) AS total,
    bool_and(success) AS success,
    coalesce(list_sort(list(expectation || ':' || column_name) FILTER (NOT success)), [])
        AS failed_checks
FROM expectation_results
GROUP BY suite
