WITH weekly AS (
    SELECT country_code, week_start,
           sum(case_amount)::BIGINT AS cases, sum(death_amount)::BIGINT AS deaths
    FROM $known_case_counts GROUP BY ALL
)
SELECT this.country_code, this.week_start, this.deaths, earlier.cases AS earlier_cases,
       if(earlier.cases > 0, 100 * this.deaths::DOUBLE / earlier.cases, NULL)
           AS deaths_per_100_cases
FROM weekly this
LEFT JOIN weekly earlier
  ON earlier.country_code = this.country_code AND earlier.week_start = this.week_start - 14
WHERE this.deaths IS NOT NULL
