WITH reported AS (
    SELECT area_code, band, data_year, avg(share::DOUBLE) AS given,
           if(given IS NULL, NULL, data_year) AS given_year
    FROM $population_all_years
    GROUP BY area_code, band, data_year
), nearest AS (
    SELECT *,
           max(given_year) OVER back AS year_0, arg_max(given, given_year) OVER back AS share_0,
           min(given_year) OVER ahead AS year_1, arg_min(given, given_year) OVER ahead AS share_1
    FROM reported
    WINDOW back AS (PARTITION BY area_code, band ORDER BY data_year),
           ahead AS (PARTITION BY area_code, band ORDER BY data_year DESC)
)
SELECT area_code, band, data_year,
       coalesce(given, share_0 + (share_1 - share_0) / (year_1 - year_0) * (data_year - year_0),
                share_0, share_1) AS share,
       CASE WHEN given IS NOT NULL THEN 'reported'
            WHEN year_0 < year_1 THEN 'interpolated'
            ELSE 'carried'
       END AS origin
FROM nearest
WHERE share IS NOT NULL
