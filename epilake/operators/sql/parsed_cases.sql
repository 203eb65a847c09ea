-- The cases feed with its date and count read; null where unreadable.
SELECT *,
       if(regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001',
          try_cast(date AS DATE), NULL) AS reported_date,
       if(regexp_full_match(daily_count, ' *[+-]?\d+ *'),
          try_cast(daily_count AS BIGINT), NULL) AS amount
FROM raw_cases_deaths
