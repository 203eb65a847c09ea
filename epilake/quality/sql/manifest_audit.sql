WITH listed AS (
    SELECT url, count(*) FILTER (status = 'landed') AS names,
           count(*) FILTER (status <> 'landed') AS lost, bool_or(status = 'replaced') AS replaced
    FROM $ingest_manifest_files
    GROUP BY url
), offered AS (
    SELECT url, len(lines) AS data_lines, body FROM $delivered_files JOIN source_files USING (url)
), compared AS (
    SELECT *, (names > 0 AND data_lines > 0) IS TRUE AS would_load,
           if(would_load, nullif(min(url) OVER (PARTITION BY body, would_load), url), NULL)
               AS copy_of
    FROM listed FULL JOIN offered USING (url)
)
SELECT url,
       CASE WHEN url IS NULL THEN 'no_path'
            WHEN body IS NULL THEN 'dead_link'
            WHEN names IS NULL THEN 'unlisted'
            WHEN names = 0 THEN if(replaced, 'replaced', 'bad_sink')
            WHEN data_lines = 0 THEN 'no_data'
            WHEN copy_of IS NOT NULL THEN 'copy'
            WHEN names > 1 THEN 'listed_twice'
            ELSE 'ok'
       END AS finding,
       coalesce(names, 0) AS sink_names, coalesce(lost, 0) AS lost_entries, data_lines, copy_of
FROM compared
