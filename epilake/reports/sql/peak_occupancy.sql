WITH daily AS (
    SELECT country, indicator, reported_date, sum(beds)::BIGINT AS level
    FROM $bed_counts GROUP BY ALL
), people AS (
    SELECT country, max(population) FILTER (population > 0) AS people
    FROM $typed_countries GROUP BY ALL
)
SELECT country, indicator,
       max(level) AS peak_level,
       first(reported_date ORDER BY level DESC, reported_date) AS peak_date,
       arg_max(level, reported_date) AS latest_level, max(reported_date) AS latest_date,
       if(peak_level > 0, latest_level / peak_level, NULL) AS latest_share_of_peak,
       100000 * peak_level::DOUBLE / people AS peak_per_100k
FROM daily JOIN people USING (country)
GROUP BY country, indicator, people
