WITH cases AS (
    SELECT country_code, reported_date AS case_date, sum(amount) AS x
    FROM $case_counts WHERE indicator = 'cases' GROUP BY ALL
), occupancy AS (
    SELECT country_code, reported_date AS bed_date, sum(beds) AS y
    FROM $bed_counts WHERE indicator = 'hospital' GROUP BY ALL
)
SELECT country_code, (bed_date - case_date)::INT AS lag_days, count(*) AS pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM cases JOIN occupancy USING (country_code)
WHERE bed_date - case_date BETWEEN 0 AND 21
GROUP BY ALL
HAVING count(*) >= 30
