-- Each data file as its header and its further lines, all as lists of unquoted fields.
WITH split AS (
    SELECT url,
           list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM source_files
    WHERE http_status = 200 AND NOT regexp_matches(body, '^[\x00- ]*<')
), parsed AS (
    SELECT url,
           [[nullif(if(field LIKE '"%"',
                       regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
             FOR field IN regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)]
            FOR line IN lines] AS lines
    FROM split
)
SELECT url, parsed.lines[1] AS header, parsed.lines[2:] AS lines FROM parsed
