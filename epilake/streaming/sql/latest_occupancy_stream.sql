SELECT country, source, indicator, reported_date, beds AS occupancy, landed_at,
       count(*) OVER (PARTITION BY country, source, indicator) AS report_rows
FROM $bed_counts
WHERE country IS NOT NULL AND source IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY country, source, indicator
                               ORDER BY reported_date DESC, landed_at DESC, beds DESC)
