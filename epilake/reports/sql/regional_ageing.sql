WITH elderly AS (
    SELECT area_code, data_year, sum(share)::DECIMAL(14, 2) AS total
    FROM $population_all_years
    WHERE band IN ('Y65_79', 'Y80_MAX') AND share IS NOT NULL AND length(area_code) > 2
      AND area_code[:2] IN (SELECT country_code_2_digit FROM dim_country)
    GROUP BY ALL
    HAVING count(DISTINCT band) = 2
)
SELECT area_code, area_code[:2] AS country_code,
       earlier.total AS share_2015, later.total AS share_2019,
       (later.total - earlier.total)::DECIMAL(14, 2) AS growth,
       rank() OVER (PARTITION BY country_code ORDER BY growth DESC) AS rank_in_country
FROM elderly earlier JOIN elderly later USING (area_code)
WHERE earlier.data_year = 2015 AND later.data_year = 2019
