WITH counts AS (
    SELECT * REPLACE ((SELECT coalesce(min(c.continent), 'unknown') FROM dim_country c
                       WHERE country_code_3_digit = country_code) AS continent)
    FROM $known_case_counts
)
SELECT ['country', 'continent', NULL, 'world'][grouping(continent, country_code) + 1] AS scope,
       continent, country_code, month_start,
       sum(case_amount)::BIGINT AS cases, sum(death_amount)::BIGINT AS deaths,
       count(DISTINCT source) AS sources, count(DISTINCT reported_date) AS report_days
FROM counts
GROUP BY ROLLUP (continent, country_code), ROLLUP (month_start)
HAVING count(*) > 0
