WITH typed AS (
    SELECT url, fields,
           [if(regexp_full_match(field, ' *[+-]?\d+ *'), try_cast(field AS BIGINT), NULL)
            FOR field IN fields] AS integers,
           [if(regexp_full_match(field, '[ \d.eE+-]+'), try_cast(field AS DOUBLE), NULL)
            FOR field IN fields] AS numbers
    FROM $delivered_lines
    WHERE contains(url, '/testing/')
)
SELECT url, fields[1] AS country, fields[2] AS country_code, fields[3] AS year_week,
       integers[4] AS new_cases, integers[5] AS tests_done, integers[6] AS population,
       numbers[7] AS testing_rate, numbers[8] AS positivity_rate, fields[9] AS testing_data_source
FROM typed
