WITH reports AS (
    SELECT * EXCLUDE (landed_at), min(landed_at) AS first_landed_at FROM $case_counts GROUP BY ALL
)
SELECT country_code, source, reported_date,
       sum(case_amount)::BIGINT AS cases_count, sum(death_amount)::BIGINT AS deaths_count,
       count(*) AS reports, max(first_landed_at) AS updated_at
FROM reports
GROUP BY ALL
