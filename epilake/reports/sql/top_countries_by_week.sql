WITH people AS (
    SELECT country_code_3_digit AS country_code, max(population) AS people
    FROM $typed_countries WHERE population > 0 GROUP BY ALL
), weekly AS (
    SELECT week_start, country_code, sum(amount)::BIGINT AS cases,
           100000 * cases::DOUBLE / people AS cases_per_100k
    FROM $case_counts JOIN people USING (country_code)
    WHERE indicator = 'cases'
    GROUP BY week_start, country_code, people
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start
                                  ORDER BY cases_per_100k DESC, country_code))::INT AS place
    FROM weekly
)
SELECT this.week_start, this.place, this.country_code, this.cases, this.cases_per_100k,
       earlier.place AS previous_place
FROM ranked this
LEFT JOIN ranked earlier
  ON earlier.country_code = this.country_code AND earlier.week_start = this.week_start - 7
WHERE this.place <= 10
