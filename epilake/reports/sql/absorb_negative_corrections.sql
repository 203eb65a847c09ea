WITH totals AS (
    SELECT *, sum(amount) OVER (PARTITION BY country_code, source, indicator ORDER BY reported_date)
                  AS total
    FROM $daily_series
), repairs AS (
    SELECT *, greatest(0, min(total) OVER (
                  PARTITION BY country_code, source, indicator ORDER BY reported_date
                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS repaired
    FROM totals
)
SELECT country_code, source, indicator, reported_date, amount AS reported_count,
       (repaired - lag(repaired, 1, 0) OVER (PARTITION BY country_code, source, indicator
                                             ORDER BY reported_date))::BIGINT AS adjusted_count
FROM repairs
