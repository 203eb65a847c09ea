WITH letters AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big, lower(big) AS small
), lookup AS (
    SELECT country_code_3_digit AS code,
           translate(trim(country_code_3_digit, ' '), big, small) AS long_code,
           translate(trim(country_code_2_digit, ' '), big, small) AS short_code,
           translate(trim(country, ' '), big, small) AS name
    FROM dim_country, letters
), feed AS (
    SELECT *,
           translate(trim(country_code, ' '), big, small) AS given_code,
           translate(trim(country, ' '), big, small) AS given_name,
           translate(trim(indicator, ' '), big, small) AS label
    FROM raw_cases_deaths, letters
), mended AS (
    SELECT *,
           coalesce(
               (SELECT min(code) FROM lookup WHERE code = country_code),
               (SELECT min(code) FROM lookup WHERE long_code = given_code
                HAVING count(DISTINCT code) = 1),
               (SELECT min(code) FROM lookup WHERE short_code = given_code
                HAVING count(DISTINCT code) = 1),
               (SELECT min(code) FROM lookup WHERE name = given_name AND country_code IS NULL
                HAVING count(DISTINCT code) = 1),
               country_code) AS new_code,
           if(label IN ('cases', 'deaths'), label, indicator) AS new_indicator,
           if(regexp_full_match(daily_count, ' *[+-]?\d{1,3}(,\d{3})+ *'),
              replace(trim(daily_count), ',', ''), daily_count) AS new_count,
           if(regexp_full_match(date, '\d\d/\d\d/\d{4}') AND date NOT LIKE '%0000',
              coalesce(try_strptime(date, '%d/%m/%Y')::DATE::VARCHAR, date), date) AS new_date
    FROM feed
)
SELECT country, new_code AS country_code, continent, population, new_indicator AS indicator,
       new_count AS daily_count, new_date AS date, rate_14_day, source, landed_at,
       concat_ws(',',
           if(new_code IS DISTINCT FROM mended.country_code, 'country_code', NULL),
           if(new_indicator <> mended.indicator, 'indicator', NULL),
           if(new_count <> mended.daily_count, 'daily_count', NULL),
           if(new_date <> mended.date, 'date', NULL)) AS repairs
FROM mended
WHERE repairs <> ''
