WITH counts AS (
    SELECT country_code, reported_date, landed_at::DATE AS landed_on, sum(amount) AS amount
    FROM $case_counts WHERE case_amount > 0 GROUP BY ALL
), recent AS (
    SELECT country_code, last_day(reported_date) + 1 AS as_of, reported_date,
           sum(amount)::BIGINT AS known_cases
    FROM counts
    WHERE as_of - reported_date <= 14 AND landed_on < as_of
    GROUP BY ALL
), rated AS (
    SELECT recent.*,
           sum(if(landed_on - mature.reported_date < as_of - recent.reported_date, amount, 0))
               / sum(amount) AS completeness
    FROM recent
    LEFT JOIN counts mature
      ON mature.country_code = recent.country_code
     AND landed_on < as_of AND mature.reported_date < as_of - 30
    GROUP BY ALL
)
SELECT *, known_cases / nullif(completeness, 0) AS estimated_cases FROM rated
