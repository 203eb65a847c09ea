WITH fields AS (
    SELECT fields[list_position(header, 'country')] AS country,
           fields[list_position(header, 'country_code')] AS country_code,
           fields[list_position(header, 'indicator')] AS indicator,
           fields[list_position(header, 'daily_count')] AS daily_count,
           fields[list_position(header, 'date')] AS date,
           fields[list_position(header, 'source')] AS source
    FROM $ingest_manifest_files JOIN $delivered_lines USING (url)
    WHERE status = 'landed' AND starts_with(sink_file_name, 'cases_deaths/')
)
SELECT try_cast(date AS DATE) AS reported_date,
       sum(try_cast(daily_count AS BIGINT)) FILTER (indicator = 'cases')::BIGINT AS cases,
       sum(try_cast(daily_count AS BIGINT)) FILTER (indicator = 'deaths')::BIGINT AS deaths,
       count(DISTINCT country_code) AS countries
FROM fields
WHERE indicator IN ('cases', 'deaths')
  AND regexp_full_match(date, '\d{4}-\d\d-\d\d') AND try_cast(date AS DATE) >= DATE '0001-01-01'
  AND regexp_full_match(daily_count, ' *[+-]?\d+ *') AND try_cast(daily_count AS BIGINT) IS NOT NULL
  AND country_code IN (SELECT country_code_3_digit FROM dim_country)
  AND length(regexp_replace(coalesce(country, ''), '^[\x00- ]+|[\x00- ]+\z', '', 'g')) <= 100
  AND length(regexp_replace(coalesce(source, ''), '^[\x00- ]+|[\x00- ]+\z', '', 'g')) <= 500
GROUP BY 1
