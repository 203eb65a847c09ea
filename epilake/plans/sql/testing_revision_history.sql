WITH landings AS (
    SELECT * FROM raw_testing
    WHERE country_code IS NOT NULL AND year_week IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country_code, year_week, testing_data_source, landed_at
        ORDER BY tests_done DESC NULLS LAST, new_cases DESC NULLS LAST)
), openings AS (
    SELECT * FROM landings
    WINDOW figure AS (PARTITION BY country_code, year_week, testing_data_source ORDER BY landed_at)
    QUALIFY row_number() OVER figure = 1
         OR new_cases IS DISTINCT FROM lag(new_cases) OVER figure
         OR tests_done IS DISTINCT FROM lag(tests_done) OVER figure
)
SELECT country_code, year_week, testing_data_source, (row_number() OVER figure)::INT AS version,
       new_cases, tests_done, landed_at AS valid_from, lead(landed_at) OVER figure AS valid_to
FROM openings
WINDOW figure AS (PARTITION BY country_code, year_week, testing_data_source ORDER BY landed_at)
