WITH lost(dataset, country_key, source, landed_at) AS (
    SELECT 'raw_cases_deaths', country_code, source, landed_at
    FROM raw_cases_deaths ANTI JOIN dim_country ON country_code = country_code_3_digit
    UNION ALL
    SELECT 'raw_hospital', country, source, landed_at
    FROM raw_hospital ANTI JOIN dim_country USING (country)
    UNION ALL
    SELECT 'raw_testing', country_code, testing_data_source, landed_at
    FROM raw_testing ANTI JOIN dim_country ON country_code = country_code_2_digit
)
SELECT dataset, country_key, count(*) AS row_count, count(DISTINCT source) AS sources,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM lost
GROUP BY ALL
