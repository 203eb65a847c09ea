WITH cells AS (
    SELECT 'raw_cases_deaths' AS dataset, column_name, value
    FROM raw_cases_deaths
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
    UNION ALL
    SELECT 'raw_hospital', column_name, value
    FROM raw_hospital
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
    UNION ALL
    SELECT 'raw_testing', column_name, value
    FROM raw_testing UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (country, country_code, year_week, testing_data_source))
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, column_name, value) AS frequency FROM cells
), text_columns AS (
    SELECT DISTINCT table_name AS dataset, column_name
    FROM information_schema.columns
    WHERE table_name IN ('raw_cases_deaths', 'raw_hospital', 'raw_testing')
      AND data_type = 'VARCHAR'
)
SELECT dataset, column_name,
       count(frequency) AS row_count,
       count(frequency) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(*) FILTER (NOT regexp_full_match(value, ' *') AND (value LIKE ' %' OR value LIKE '% '))
           AS padded_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(frequency) FILTER (value IS NOT NULL) AS top_count
FROM text_columns LEFT JOIN counted USING (dataset, column_name)
GROUP BY ALL
