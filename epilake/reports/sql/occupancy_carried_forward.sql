WITH candidates AS (
    SELECT *, reported_date + unnest(range(7))::INT AS day FROM $revised_levels
), in_effect AS (
    SELECT * FROM candidates
    QUALIFY reported_date = max(reported_date) OVER (PARTITION BY country, source, indicator, day)
)
SELECT country, indicator, day AS reported_date, sum(beds)::BIGINT AS occupancy,
       count(*) AS sources, count(*) FILTER (in_effect.reported_date < day) AS carried_sources
FROM in_effect
GROUP BY country, indicator, day
