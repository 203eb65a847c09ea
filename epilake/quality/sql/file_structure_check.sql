SELECT url,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN declared IS NULL THEN 'undeclared'
            WHEN header = declared THEN 'match'
            WHEN list_sort(header) = list_sort(declared) THEN 'reordered'
            ELSE 'different'
       END AS header_state,
       len(lines) AS data_lines,
       len([line FOR line IN lines IF len(line) < len(header)]) AS short_lines,
       len([line FOR line IN lines IF len(line) > len(header)]) AS long_lines
FROM $declared_files
