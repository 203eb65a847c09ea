-- The hospital feed with its date and value read; null where unreadable.
SELECT *,
       if(regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001',
          try_cast(date AS DATE), NULL) AS reported_date,
       if(regexp_full_match(value, ' *[+-]?\d+(\.\d+)? *'), trim(value, ' '), NULL) AS number,
       try_cast(try_cast(number AS DECIMAL(38, 0)) AS BIGINT) AS beds
FROM raw_hospital
