WITH counts AS (
    SELECT country_code, week_start,
           sum(case_amount)::BIGINT AS cases, sum(death_amount)::BIGINT AS deaths
    FROM $known_case_counts GROUP BY ALL
), daily_beds AS (
    SELECT country_code, reported_date, sum(hospital_beds) AS hospital, sum(icu_beds) AS icu
    FROM $bed_counts WHERE country_code IS NOT NULL GROUP BY ALL
), peaks AS (
    SELECT country_code, date_trunc('week', reported_date)::DATE AS week_start,
           max(hospital)::BIGINT AS peak_hospital, max(icu)::BIGINT AS peak_icu
    FROM daily_beds GROUP BY ALL
), coded_testing AS (
    SELECT *, (SELECT min(country_code_3_digit) FROM dim_country
               WHERE country_code_2_digit = country_code) AS code
    FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_testing)
), tested AS (
    SELECT code AS country_code, week_start, sum(tests_done)::BIGINT AS tests
    FROM coded_testing JOIN $iso_weeks USING (year_week)
    WHERE code IS NOT NULL AND tests_done IS NOT NULL
    GROUP BY code, week_start
)
SELECT *
FROM counts
FULL JOIN peaks USING (country_code, week_start)
FULL JOIN tested USING (country_code, week_start)
