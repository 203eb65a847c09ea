WITH daily AS (SELECT * FROM $daily_series WHERE indicator = 'cases')
SELECT country_code, source, this.reported_date, this.amount AS cases,
       count(*)::INT AS baseline_days, median(earlier.amount::DOUBLE) AS baseline_median
FROM daily this JOIN daily earlier USING (country_code, source)
WHERE this.reported_date - earlier.reported_date BETWEEN 1 AND 14
GROUP BY ALL
HAVING baseline_days >= 7 AND cases >= 20 AND cases > 4 * baseline_median
