WITH counts AS (
    SELECT *, month_start + INTERVAL 1 MONTH AS closing FROM $case_counts WHERE indicator = 'cases'
)
SELECT country_code, month_start,
       sum(if(landed_at < closing, amount, 0))::BIGINT AS cases_at_close,
       sum(if(landed_at < closing + INTERVAL 7 DAY, amount, 0))::BIGINT AS cases_after_7_days,
       sum(if(landed_at < closing + INTERVAL 30 DAY, amount, 0))::BIGINT AS cases_after_30_days,
       sum(amount)::BIGINT AS cases_final,
       count(*) FILTER (landed_at >= closing) AS late_rows
FROM counts
GROUP BY ALL
