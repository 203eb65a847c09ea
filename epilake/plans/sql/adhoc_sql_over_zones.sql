WITH population AS $population_by_age,
     processed AS $cases_and_deaths,
     cases AS $publish_cases_and_deaths,
     testing AS $publish_testing,
     beds AS (
         SELECT country_code_3_digit, sum(hospital_occupancy_count) AS beds
         FROM $publish_hospital_admissions GROUP BY country_code_3_digit, reported_date
     ),
     codes AS (
         SELECT country_code AS code FROM raw_cases_deaths
         UNION SELECT country_code_3_digit FROM population
         UNION SELECT country_code_3_digit FROM cases
         UNION SELECT country_code_3_digit FROM testing
         UNION SELECT country_code_3_digit FROM beds
     )
SELECT code AS country_code,
       (SELECT max(p.population) FROM population p WHERE country_code_3_digit = code) AS population,
       (SELECT nullif(count(*), 0) FROM raw_cases_deaths r WHERE r.country_code = code)
           AS raw_case_rows,
       (SELECT nullif(count(*), 0) FROM processed WHERE country_code_3_digit = code)
           AS processed_case_rows,
       (SELECT sum(cases_count)::BIGINT FROM cases WHERE country_code_3_digit = code)
           AS served_cases,
       (SELECT sum(tests_done)::BIGINT FROM testing WHERE country_code_3_digit = code)
           AS served_tests,
       (SELECT max(b.beds)::BIGINT FROM beds b WHERE country_code_3_digit = code) AS peak_beds
FROM codes
WHERE code IN (SELECT country_code_3_digit FROM dim_country)
