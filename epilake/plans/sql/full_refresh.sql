WITH outputs(job, code, amount) AS (
    SELECT 'population_by_age', country_code_3_digit, population FROM $population_by_age
    UNION ALL
    SELECT 'weekly_testing', country_code_3_digit, tests_done FROM $weekly_testing
    UNION ALL
    SELECT 'cases_and_deaths', country_code_3_digit, cases_count FROM $cases_and_deaths
    UNION ALL
    SELECT 'hospital_admissions_daily', country_code_3_digit, hospital_occupancy_count
    FROM $hospital_admissions_daily
    UNION ALL
    SELECT 'publish_testing', country_code_3_digit, tests_done FROM $publish_testing
    UNION ALL
    SELECT 'publish_cases_and_deaths', country_code_3_digit, cases_count
    FROM $publish_cases_and_deaths
    UNION ALL
    SELECT 'publish_hospital_admissions', country_code_3_digit, hospital_occupancy_count
    FROM $publish_hospital_admissions
), jobs AS (
    SELECT unnest(['population_by_age', 'weekly_testing', 'cases_and_deaths',
                   'hospital_admissions_daily', 'publish_testing', 'publish_cases_and_deaths',
                   'publish_hospital_admissions']) AS job
)
SELECT jobs.job,
       if(starts_with(jobs.job, 'publish'), 'serving', 'processed') AS zone,
       count(outputs.job) AS row_count,
       count(DISTINCT nullif(regexp_replace(code, '^[\x00- ]+|[\x00- ]+\z', '', 'g'), ''))
           AS countries,
       sum(amount)::BIGINT AS control_total
FROM jobs LEFT JOIN outputs ON outputs.job = jobs.job
GROUP BY jobs.job
