WITH labels AS (
    SELECT year_week FROM raw_testing UNION SELECT year_week FROM raw_hospital
), years(number) AS (
    SELECT year(the_date) FROM dim_date
    UNION ALL
    SELECT try_cast(year_week[:4] AS INT) FROM labels
    WHERE strftime(try_strptime(year_week || '-1', '%G-W%V-%u'), '%G-W%V') = year_week
      AND year_week >= '0001'
), days AS (
    SELECT unnest(generate_series(make_date(min(number), 1, 1), make_date(max(number), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS d
    FROM years
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS the_date, year(d)::INT AS the_year,
       month(d)::INT AS the_month, day(d)::INT AS the_day, dayname(d) AS day_name,
       dayofyear(d) AS day_of_year, (day(d) + 6) // 7 AS week_of_month, week(d) AS week_of_year,
       monthname(d) AS month_name, strftime(d, '%Y%m')::INT AS year_month,
       (100 * year(d) + week(d))::INT AS year_week
FROM days
