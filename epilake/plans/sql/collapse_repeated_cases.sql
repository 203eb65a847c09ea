SELECT * EXCLUDE (landed_at), count(*) AS copies,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM raw_cases_deaths
GROUP BY ALL
