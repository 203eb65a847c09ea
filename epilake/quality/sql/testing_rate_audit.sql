WITH checks AS (
    SELECT *, 'positivity_rate' AS rule_name, positivity_rate AS stated,
           100 * new_cases::DOUBLE / tests_done AS expected
    FROM raw_testing WHERE tests_done > 0 AND isfinite(stated) AND abs(stated - expected) > 0.01
    UNION ALL
    SELECT *, 'testing_rate', testing_rate AS stated,
           100000 * tests_done::DOUBLE / population AS expected
    FROM raw_testing WHERE population > 0 AND isfinite(stated) AND abs(stated - expected) > 0.01
    UNION ALL
    SELECT *, 'cases_exceed_tests', new_cases::DOUBLE, tests_done::DOUBLE
    FROM raw_testing WHERE new_cases > tests_done
)
SELECT country_code, year_week, testing_data_source, landed_at, rule_name, stated, expected
FROM checks
