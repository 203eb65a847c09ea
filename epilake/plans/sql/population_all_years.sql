WITH cells AS (
    SELECT string_split(indic_de_geo_time, ',') AS pieces,
           unnest([2015, 2016, 2017, 2018, 2019, 2020]) AS data_year,
           unnest([y2015, y2016, y2017, y2018, y2019, y2020]) AS text
    FROM raw_population
    WHERE contains(indic_de_geo_time, ',')
), numbers AS (
    SELECT *, trim(regexp_replace(text, '[a-z]', '', 'g'), ' ') AS number FROM cells
)
SELECT pieces[2] AS area_code,
       replace(pieces[1], 'PC_', '') AS band,
       data_year,
       if(regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?'),
          try_cast(number AS DECIMAL(4, 2)), NULL) AS share,
       nullif(regexp_replace(text, '[^a-z]', '', 'g'), '') AS flags
FROM numbers
