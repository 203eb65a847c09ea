WITH landings AS (
    SELECT 'raw_cases_deaths' AS dataset, source, landed_at FROM raw_cases_deaths
    UNION ALL SELECT 'raw_hospital', source, landed_at FROM raw_hospital
    UNION ALL SELECT 'raw_testing', testing_data_source, landed_at FROM raw_testing
), register AS (
    SELECT dataset, source, count(*) AS row_count,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM landings
    WHERE source IS NOT NULL
    GROUP BY dataset, source
)
SELECT *,
       date_diff('day', last_landed_at::DATE,
                 max(last_landed_at::DATE) OVER (PARTITION BY dataset))::INTEGER AS silent_days,
       silent_days > 14 AS is_overdue
FROM register
