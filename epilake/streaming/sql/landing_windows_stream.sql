WITH landings AS (
    SELECT 'raw_cases_deaths' AS dataset, source, landed_at FROM raw_cases_deaths
    UNION ALL SELECT 'raw_hospital', source, landed_at FROM raw_hospital
    UNION ALL SELECT 'raw_testing', testing_data_source, landed_at FROM raw_testing
)
SELECT dataset,
       (landed_at - INTERVAL 1083 SECOND)::DATE + INTERVAL 1083 SECOND AS window_start,
       window_start + INTERVAL 1 DAY AS window_end,
       count(*) AS row_count, count(*) - count(source) AS rows_without_source,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landings
GROUP BY 1, 2
