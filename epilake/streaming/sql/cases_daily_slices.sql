SELECT reported_date AS slice_date, country_code, count(*) AS report_rows,
       sum(case_amount)::BIGINT AS cases, sum(death_amount)::BIGINT AS deaths,
       max(landed_at) AS last_landed_at
FROM $known_case_counts
GROUP BY ALL
