WITH rated AS (
    SELECT *, beds > 0
              AND 5 * beds::HUGEINT
                  >= 4 * max(beds::HUGEINT) OVER (PARTITION BY country, source, indicator)
              AS high
    FROM $revised_levels
), linked AS (
    SELECT *, lag(high) OVER series AND reported_date - lag(reported_date) OVER series <= 3
                  AS continues
    FROM rated
    WINDOW series AS (PARTITION BY country, source, indicator ORDER BY reported_date)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY country, source, indicator ORDER BY reported_date) AS episode
    FROM linked WHERE high
)
SELECT country, source, indicator, min(reported_date) AS start_date, max(reported_date) AS end_date,
       count(*) AS reported_days, max(beds) AS peak_level
FROM numbered
GROUP BY country, source, indicator, episode
