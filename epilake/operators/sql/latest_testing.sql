-- The last revision of each testing figure for a real ISO week.
SELECT *
FROM raw_testing JOIN $iso_weeks USING (year_week)
WHERE country_code IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country_code, year_week, testing_data_source
    ORDER BY landed_at DESC, tests_done DESC NULLS LAST, new_cases DESC NULLS LAST)
