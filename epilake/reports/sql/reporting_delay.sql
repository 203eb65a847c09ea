WITH reports AS (
    SELECT country_code, reported_date, (min(landed_at)::DATE - reported_date)::INT AS delay
    FROM $parsed_cases
    WHERE country_code IS NOT NULL AND reported_date IS NOT NULL
    GROUP BY country_code, source, reported_date
), months AS (
    SELECT country_code, date_trunc('month', reported_date)::DATE AS month_start,
           count(*) AS reports, count(*) FILTER (delay > 1) AS late_reports,
           list(delay ORDER BY delay) AS delays
    FROM reports GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       delays[(reports * 50 + 99) // 100] AS median_days,
       delays[(reports * 90 + 99) // 100] AS p90_days,
       delays[(reports * 99 + 99) // 100] AS p99_days,
       delays[-1] AS max_days
FROM months
