WITH parsed AS (
    SELECT *,
           if(regexp_full_match(population, ' *[+-]?\d+ *'),
              try_cast(population AS BIGINT), NULL) AS people,
           if(regexp_full_match(rate_14_day, ' *[+-]?\d+(\.\d+)? *'),
              try_cast(rate_14_day AS DOUBLE), NULL) AS rate
    FROM $parsed_cases
)
SELECT country, country_code, continent, people AS population, indicator, amount AS daily_count,
       reported_date, rate AS rate_14_day, source, landed_at,
       nullif(concat_ws(',',
           if(parsed.population IS NOT NULL AND people IS NULL, 'population', NULL),
           if(parsed.daily_count IS NOT NULL AND amount IS NULL, 'daily_count', NULL),
           if(parsed.date IS NOT NULL AND reported_date IS NULL, 'date', NULL),
           if(parsed.rate_14_day IS NOT NULL AND rate IS NULL, 'rate_14_day', NULL)
       ), '') AS unreadable
FROM parsed
