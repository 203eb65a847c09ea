WITH outcomes(dataset, outcome) AS (
    SELECT 'raw_cases_deaths',
           CASE WHEN (indicator IN ('cases', 'deaths')) IS NOT TRUE THEN 'other_indicator'
                WHEN (country_code IN (SELECT country_code_3_digit FROM dim_country)) IS NOT TRUE
                     THEN 'unknown_country'
                WHEN reported_date IS NULL THEN 'bad_date'
                WHEN amount IS NULL THEN 'bad_number'
                ELSE 'clean'
           END
    FROM $parsed_cases
    UNION ALL
    SELECT 'raw_hospital',
           CASE WHEN (indicator IN ('hospital', 'icu')) IS NOT TRUE THEN 'other_indicator'
                WHEN (country IN (SELECT country FROM dim_country)) IS NOT TRUE
                     THEN 'unknown_country'
                WHEN reported_date IS NULL THEN 'bad_date'
                WHEN number IS NULL THEN 'bad_number'
                ELSE 'clean'
           END
    FROM $parsed_hospital
    UNION ALL
    SELECT 'raw_testing',
           CASE WHEN (country_code IN (SELECT country_code_2_digit FROM dim_country)) IS NOT TRUE
                     THEN 'unknown_country'
                WHEN (year_week IN (SELECT year_week FROM $labelled_days)) IS NOT TRUE
                     THEN 'unknown_week'
                WHEN 1 < row_number() OVER (
                         PARTITION BY country, country_code, year_week, new_cases, tests_done,
                                      population, testing_rate, positivity_rate,
                                      testing_data_source)
                     THEN 'repeat'
                ELSE 'clean'
           END
    FROM raw_testing
)
SELECT dataset, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM outcomes
GROUP BY dataset, outcome
