WITH country_weeks AS (
    SELECT country_code, year_week, sum(tests_done) AS tests, max(population) AS people
    FROM $known_testing GROUP BY ALL
)
SELECT if(grouping(country_code) = 1, 'world', 'country') AS scope, country_code, year_week,
       sum(tests)::BIGINT AS tests_done, sum(people)::BIGINT AS population,
       100000 * sum(tests) / nullif(sum(people), 0) AS tests_per_100k
FROM country_weeks
WHERE tests IS NOT NULL AND people IS NOT NULL
GROUP BY ROLLUP (country_code), year_week
