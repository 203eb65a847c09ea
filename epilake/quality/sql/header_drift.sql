WITH layouts AS (
    SELECT dataset, declared, [coalesce(name, '') FOR name IN header] AS names, count(*) AS files,
           sum(len(lines))::BIGINT AS data_lines, min(url) AS example_url
    FROM $declared_files
    WHERE dataset IS NOT NULL AND header IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, array_to_string(names, ',') AS header, files, data_lines, example_url,
       nullif(array_to_string([n FOR n IN declared IF n NOT IN names], ','), '') AS missing_columns,
       nullif(array_to_string([n FOR n IN names IF n NOT IN declared], ','), '') AS unknown_columns,
       names[:len(declared)] = declared AS fits_by_position
FROM layouts
