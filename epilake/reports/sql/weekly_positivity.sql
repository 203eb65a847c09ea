SELECT if(grouping(country_code) = 1, 'world', 'country') AS scope, country_code, year_week,
       sum(new_cases)::BIGINT AS new_cases, sum(tests_done)::BIGINT AS tests_done,
       100 * sum(new_cases) / nullif(sum(tests_done), 0) AS positivity
FROM $known_testing
WHERE new_cases IS NOT NULL AND tests_done IS NOT NULL
GROUP BY ROLLUP (country_code), year_week
