WITH counts AS (
    SELECT *, count(DISTINCT indicator) OVER (PARTITION BY country_code, source, reported_date) = 2
                  AS paired
    FROM $known_case_counts
)
SELECT reported_date, sum(death_amount)::BIGINT AS deaths,
       sum(case_amount) FILTER (paired)::BIGINT AS paired_cases,
       sum(death_amount) FILTER (paired)::BIGINT AS paired_deaths,
       100 * paired_deaths::DOUBLE / nullif(paired_cases, 0) AS deaths_per_100_cases
FROM counts
GROUP BY reported_date
