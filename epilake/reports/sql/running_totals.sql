SELECT DISTINCT country_code, source, reported_date,
       coalesce(sum(case_amount) OVER by_source, 0)::BIGINT AS cumulative_cases,
       coalesce(sum(death_amount) OVER by_source, 0)::BIGINT AS cumulative_deaths,
       coalesce(sum(case_amount) OVER by_country, 0)::BIGINT AS country_cumulative_cases
FROM $case_counts
WINDOW by_source AS (PARTITION BY country_code, source ORDER BY reported_date),
       by_country AS (PARTITION BY country_code ORDER BY reported_date)
