SELECT country_code, indicator, date_trunc('month', reported_date)::DATE AS month_start,
       count(*) AS row_count, count(amount) AS value_count, sum(amount)::BIGINT AS total,
       min(amount) AS smallest, max(amount) AS largest, avg(amount) AS mean
FROM $parsed_cases
GROUP BY ALL
