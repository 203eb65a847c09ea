WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY year_week ORDER BY the_date) AS position,
           count(*) OVER (PARTITION BY year_week) AS n
    FROM (SELECT DISTINCT * FROM $labelled_days WHERE the_date IS NOT NULL)
)
SELECT country_code, the_date,
       sum(new_cases // n + (position <= new_cases % n)::INT) FILTER (new_cases >= 0)::BIGINT
           AS new_cases,
       sum(tests_done // n + (position <= tests_done % n)::INT) FILTER (tests_done >= 0)::BIGINT
           AS tests_done,
       count(*) AS weekly_rows
FROM $known_testing JOIN days USING (year_week)
GROUP BY country_code, the_date
