WITH weights AS (
    SELECT days_later::INTEGER AS days_later, density / sum(density) OVER () AS weight
    FROM (SELECT days_later, days_later ^ 3 * exp(-days_later / 1.25) AS density
          FROM range(1, 15) t(days_later))
), daily AS (
    SELECT country_code, reported_date, greatest(cases, 0) AS cases FROM $incidence_14_day
), exposure AS (
    SELECT country_code, reported_date + days_later AS reported_date, sum(cases * weight) AS load
    FROM daily, weights
    GROUP BY ALL
), weekly AS (
    SELECT country_code, reported_date, (sum(cases) OVER week)::BIGINT AS cases,
           sum(load) OVER week AS infectious
    FROM daily LEFT JOIN exposure USING (country_code, reported_date)
    WINDOW week AS (PARTITION BY country_code ORDER BY reported_date ROWS 6 PRECEDING)
    QUALIFY row_number() OVER week >= 21 AND infectious >= 12
)
SELECT *, (cases + 1) / (infectious + 0.2) AS reproduction_number,
       sqrt(cases + 1) / (infectious + 0.2) AS standard_error
FROM weekly
