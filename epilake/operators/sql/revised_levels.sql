-- The last revision of each series and day.
SELECT country, source, indicator, reported_date, beds
FROM $bed_counts
WHERE country IS NOT NULL AND source IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY country, source, indicator, reported_date
                               ORDER BY landed_at DESC, beds DESC)
