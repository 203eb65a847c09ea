WITH weeks AS (
    SELECT year_week, min(the_date) AS week_start_date, max(the_date) AS week_end_date
    FROM $labelled_days GROUP BY ALL
), codes AS (
    SELECT country, min(country_code_3_digit) AS country_code_3_digit FROM dim_country GROUP BY ALL
), admissions AS (
    SELECT *, try_cast(number AS DECIMAL(28, 2)) AS amount FROM $parsed_hospital
)
SELECT country, country_code_3_digit, year_week, week_start_date, week_end_date, source,
       sum(amount) FILTER (indicator = 'hospital_weekly')::DECIMAL(28, 2) AS hospital_admissions,
       sum(amount) FILTER (indicator = 'icu_weekly')::DECIMAL(28, 2) AS icu_admissions
FROM admissions JOIN codes USING (country) JOIN weeks USING (year_week)
WHERE indicator IN ('hospital_weekly', 'icu_weekly')
GROUP BY ALL
