WITH periods AS (
    SELECT unnest(['day', 'week', 'month']) AS grain,
           unnest([reported_date, week_start, month_start]) AS period_start, country_code, amount
    FROM $known_case_counts WHERE indicator = 'cases'
)
SELECT grain, period_start, sum(amount)::BIGINT AS cases, count(DISTINCT country_code) AS countries,
       (sum(sum(amount)) OVER (PARTITION BY grain ORDER BY period_start))::BIGINT
           AS cumulative_cases
FROM periods
GROUP BY grain, period_start
