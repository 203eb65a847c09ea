WITH overview AS (
    SELECT reported_date::VARCHAR AS period,
           sum(cases_count)::DOUBLE AS cases,
           sum(deaths_count)::DOUBLE AS deaths,
           100 * sum(deaths_count) FILTER (cases_count IS NOT NULL)
               / nullif(sum(cases_count) FILTER (deaths_count IS NOT NULL), 0) AS mortality
    FROM $publish_cases_and_deaths GROUP BY 1
), strain AS (
    SELECT reported_date::VARCHAR AS period,
           sum(hospital_occupancy_count)::DOUBLE AS hospital,
           sum(icu_occupancy_count)::DOUBLE AS icu
    FROM $publish_hospital_admissions GROUP BY 1
), country_weeks AS (
    SELECT year_week, sum(tests_done) AS tests, max(population) AS people
    FROM $publish_testing GROUP BY country_code_2_digit, year_week
), figures(page, period, measure, amount) AS (
    SELECT 'overview', period, unnest(['cases', 'deaths', 'deaths_per_100_cases']),
           unnest([cases, deaths, mortality])
    FROM overview
    UNION ALL
    SELECT 'strain', period, unnest(['hospital_occupancy', 'icu_occupancy']),
           unnest([hospital, icu])
    FROM strain
    UNION ALL
    SELECT 'testing', year_week, 'positivity',
           100 * sum(new_cases) FILTER (tests_done IS NOT NULL)
               / nullif(sum(tests_done) FILTER (new_cases IS NOT NULL), 0)
    FROM $publish_testing GROUP BY year_week
    UNION ALL
    SELECT 'testing', year_week, 'tests_per_100k',
           100000 * sum(tests) FILTER (people IS NOT NULL)
               / nullif(sum(people) FILTER (tests IS NOT NULL), 0)
    FROM country_weeks GROUP BY year_week
)
SELECT * FROM figures WHERE period IS NOT NULL
