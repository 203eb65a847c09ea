-- The sum of each named source, indicator and day.
SELECT country_code, source, indicator, reported_date, sum(amount)::BIGINT AS amount
FROM $case_counts
WHERE source IS NOT NULL
GROUP BY ALL
