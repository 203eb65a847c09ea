WITH processed(dataset, code, period, source, first_count, second_count) AS (
    SELECT 'cases_and_deaths', country_code_3_digit, reported_date::VARCHAR, source,
           cases_count, deaths_count
    FROM $cases_and_deaths
    UNION ALL
    SELECT 'hospital_admissions_daily', country_code_3_digit, reported_date::VARCHAR, source,
           hospital_occupancy_count, icu_occupancy_count
    FROM $hospital_admissions_daily
    UNION ALL
    SELECT 'weekly_testing', country_code_3_digit, year_week, testing_data_source,
           new_cases, tests_done
    FROM $weekly_testing
), trimmed AS (
    SELECT dataset, first_count, second_count,
           nullif(regexp_replace(COLUMNS('code|period|source'), '^[\x00- ]+|[\x00- ]+\z', '', 'g'),
                  '')
    FROM processed
), marked AS (
    SELECT dataset,
           MAP {'complete': code || period || source IS NULL
                            OR coalesce(first_count, second_count) IS NULL,
                'unique': count(*) OVER (PARTITION BY dataset, code, period, source) > 1,
                'non_negative': first_count < 0 OR second_count < 0} AS fails
    FROM trimmed
), datasets(dataset, published) AS (
    SELECT 'cases_and_deaths', count(*) FROM $publish_cases_and_deaths
    UNION ALL SELECT 'hospital_admissions_daily', count(*) FROM $publish_hospital_admissions
    UNION ALL SELECT 'weekly_testing', count(*) FROM $publish_testing
), results AS (
    SELECT dataset, rule, published, count(fails) AS row_count,
           count(*) FILTER (fails[rule]) AS failed_rows, 20 * failed_rows <= row_count AS passed
    FROM (SELECT *, unnest(['complete', 'unique', 'non_negative']) AS rule FROM datasets)
    LEFT JOIN marked USING (dataset)
    GROUP BY dataset, rule, published
)
SELECT dataset, rule, row_count, failed_rows, passed,
       if(bool_and(passed) OVER (PARTITION BY dataset), published, 0) AS served_rows
FROM results
