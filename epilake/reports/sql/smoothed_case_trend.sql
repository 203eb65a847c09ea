WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY country_code, source ORDER BY reported_date) AS step
    FROM $daily_series WHERE indicator = 'cases'
), trend AS (
    SELECT *, greatest(amount, 0)::DOUBLE AS smoothed FROM days WHERE step = 1
    UNION ALL
    SELECT days.*, 0.25 * least(greatest(days.amount, 0), 3 * smoothed + 10) + 0.75 * smoothed
    FROM trend
    JOIN days ON days.country_code = trend.country_code AND days.source = trend.source
             AND days.step = trend.step + 1
)
SELECT country_code, source, reported_date, amount AS cases, smoothed FROM trend
