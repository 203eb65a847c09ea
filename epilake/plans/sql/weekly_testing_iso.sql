WITH weeks AS (
    SELECT strftime(the_date, '%G-W%V') AS year_week,
           min(the_date) AS week_start_date, max(the_date) AS week_end_date
    FROM dim_date GROUP BY 1
)
SELECT DISTINCT raw_testing.country, country_code_2_digit, country_code_3_digit, weeks.*, new_cases,
       tests_done, raw_testing.population, testing_rate, positivity_rate, testing_data_source
FROM raw_testing
JOIN weeks USING (year_week)
JOIN dim_country ON country_code = country_code_2_digit
