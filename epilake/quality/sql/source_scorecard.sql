WITH judged AS (
    SELECT *, if(indicator IN ('cases', 'deaths') AND amount IS NOT NULL, reported_date, NULL)
                  AS usable_date
    FROM $parsed_cases
)
SELECT country_code, source, count(*) AS row_count,
       count(*) - count(usable_date) AS unusable_rows,
       count(usable_date) FILTER (amount < 0) AS corrections,
       count(*) FILTER (landed_at::DATE - usable_date > 1) AS late_rows,
       min(usable_date) AS first_date, max(usable_date) AS last_date,
       count(DISTINCT usable_date) AS reported_days,
       reported_days / (last_date - first_date + 1) AS completeness
FROM judged
GROUP BY country_code, source
