SELECT country_code, year_week, testing_data_source, new_cases, tests_done, population,
       min(landed_at) OVER (PARTITION BY country_code, year_week, testing_data_source)
           AS first_landed_at,
       landed_at AS updated_at
FROM raw_testing
WHERE country_code IS NOT NULL AND year_week IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country_code, year_week, testing_data_source
    ORDER BY landed_at DESC, tests_done DESC NULLS LAST, new_cases DESC NULLS LAST,
             population DESC NULLS LAST)
