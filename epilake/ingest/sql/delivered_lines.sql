-- The fields of every data line, beside those of its file's header.
SELECT url, header, unnest(lines) AS fields FROM $delivered_files
