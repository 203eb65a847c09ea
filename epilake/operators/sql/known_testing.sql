-- Distinct testing rows of known countries and weeks.
SELECT DISTINCT * EXCLUDE (landed_at)
FROM raw_testing
WHERE country_code IN (SELECT country_code_2_digit FROM dim_country)
  AND year_week IN (SELECT year_week FROM $labelled_days)
