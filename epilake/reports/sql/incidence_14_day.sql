WITH daily AS (
    SELECT country_code, reported_date, sum(amount) AS amount
    FROM $known_case_counts WHERE indicator = 'cases' GROUP BY ALL
), days AS (
    SELECT country_code,
           unnest(generate_series(min(reported_date), max(reported_date), INTERVAL 1 DAY))::DATE
               AS reported_date
    FROM daily GROUP BY country_code
), sums AS (
    SELECT country_code, reported_date, coalesce(amount, 0)::BIGINT AS cases,
           sum(cases) OVER (series ROWS 6 PRECEDING) AS week,
           sum(cases) OVER (series ROWS 13 PRECEDING) AS fortnight
    FROM days LEFT JOIN daily USING (country_code, reported_date)
    WINDOW series AS (PARTITION BY country_code ORDER BY reported_date)
)
SELECT country_code, reported_date, cases, week / 7 AS mean_7_day,
       100000 * fortnight / (SELECT max(population) FROM $typed_countries
                             WHERE country_code_3_digit = country_code AND population > 0)
           AS per_100k_14_day,
       if(fortnight > week, week / (fortnight - week), NULL) AS weekly_growth
FROM sums
