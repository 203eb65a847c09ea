WITH coded_testing AS (
    SELECT *, (SELECT min(country_code_3_digit) FROM dim_country
               WHERE country_code_2_digit = country_code) AS code
    FROM $latest_testing
), tested AS (
    SELECT code AS country_code, week_start, sum(tests_done) AS tests
    FROM coded_testing GROUP BY code, week_start
), weeks AS (
    SELECT *, (SELECT max(population) FROM $typed_countries
               WHERE country_code_3_digit = country_code AND population > 0) AS population
    FROM (SELECT country_code, week_start, cases FROM $country_week_surveillance)
    LEFT JOIN tested USING (country_code, week_start)
    WHERE cases IS NOT NULL
), rates AS (
    SELECT week.country_code, week.week_start,
           100000 * (week.cases + prior.cases)::DOUBLE / week.population AS per_100k_14_day,
           if(week.tests > 0, 100 * week.cases::DOUBLE / week.tests, NULL) AS cases_per_100_tests
    FROM weeks week
    LEFT JOIN weeks prior
      ON prior.country_code = week.country_code AND prior.week_start = week.week_start - 7
)
SELECT *,
       CASE WHEN per_100k_14_day IS NULL THEN 'unknown'
            WHEN per_100k_14_day >= 150 THEN 'high'
            WHEN cases_per_100_tests IS NULL THEN 'unknown'
            WHEN per_100k_14_day >= 50 AND cases_per_100_tests >= 4 THEN 'high'
            WHEN per_100k_14_day >= 25 OR cases_per_100_tests >= 4 THEN 'raised'
            ELSE 'low'
       END AS risk_level
FROM rates
