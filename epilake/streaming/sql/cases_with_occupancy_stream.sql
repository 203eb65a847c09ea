WITH cases AS (
    SELECT country_code, reported_date, sum(amount)::BIGINT AS cases
    FROM $known_case_counts WHERE indicator = 'cases' GROUP BY ALL
), occupancy AS (
    SELECT country_code, reported_date, sum(beds)::BIGINT AS hospital_occupancy
    FROM $bed_counts WHERE indicator = 'hospital' AND country_code IS NOT NULL GROUP BY ALL
)
SELECT * FROM cases FULL JOIN occupancy USING (country_code, reported_date)
