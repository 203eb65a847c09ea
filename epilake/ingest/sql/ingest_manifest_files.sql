WITH answered AS (
    SELECT *,
           CASE WHEN sink_file_name IS NULL
                     OR regexp_matches('/' || sink_file_name || '/', '/\.{0,2}/')
                     OR list_max([strlen(piece) FOR piece IN split(sink_file_name, '/')]) > 255
                    THEN 'bad_sink'
                WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'unavailable'
                WHEN regexp_matches(body, '^[\x00- ]*<') THEN 'html'
           END AS fault
    FROM $manifest_urls LEFT JOIN source_files USING (url)
), checked AS (
    SELECT *, coalesce(fault, (SELECT min('bad_sink') FROM answered other
                               WHERE other.fault IS NULL
                                 AND other.sink_file_name ^@ (entry.sink_file_name || '/')))
                  AS refusal
    FROM answered entry
), decided AS (
    SELECT *, coalesce(refusal,
                       if(entry_id = max(entry_id) OVER (PARTITION BY sink_file_name, refusal),
                          'landed', 'replaced')) AS status
    FROM checked
)
SELECT entry_id, url, sink_file_name, status,
       if(status = 'landed', strlen(body), NULL) AS size_bytes,
       if(status = 'landed', sha256(body), NULL) AS sha256
FROM decided
