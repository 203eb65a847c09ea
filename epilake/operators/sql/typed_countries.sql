-- The country lookup with its population read.
SELECT * REPLACE (if(regexp_full_match(population, ' *[+-]?\d+ *'),
                     try_cast(population AS BIGINT), NULL) AS population)
FROM dim_country
