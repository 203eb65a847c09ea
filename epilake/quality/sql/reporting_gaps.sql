SELECT country_code, source, indicator,
       lag(reported_date) OVER (PARTITION BY country_code, source, indicator
                                ORDER BY reported_date) + 1 AS gap_start,
       reported_date - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS missing_days
FROM $daily_series
QUALIFY gap_start <= gap_end
