WITH offices AS (
    SELECT country_code, week_start, sum(amount)::BIGINT AS office_cases
    FROM $known_case_counts WHERE indicator = 'cases' GROUP BY ALL
), coded AS (
    SELECT *, (SELECT min(country_code_3_digit) FROM dim_country
               WHERE country_code_2_digit = country_code) AS code
    FROM $latest_testing
), laboratories AS (
    SELECT code AS country_code, week_start, sum(new_cases)::BIGINT AS laboratory_cases
    FROM coded WHERE code IS NOT NULL AND new_cases IS NOT NULL GROUP BY code, week_start
)
SELECT *, office_cases - laboratory_cases AS difference
FROM offices FULL JOIN laboratories USING (country_code, week_start)
