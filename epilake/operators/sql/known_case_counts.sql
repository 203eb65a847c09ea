-- Readable counts of the countries in the lookup.
SELECT * FROM $case_counts WHERE country_code IN (SELECT country_code_3_digit FROM dim_country)
