SELECT if(grouping(country) = 1, 'world', 'country') AS scope, country, reported_date,
       sum(hospital_beds)::BIGINT AS hospital_occupancy, sum(icu_beds)::BIGINT AS icu_occupancy,
       count(DISTINCT source) AS sources
FROM $bed_counts
WHERE country IN (SELECT country FROM dim_country)
GROUP BY ROLLUP (country), reported_date
