-- The status of each window's latest run.
SELECT trigger_id, window_start, last(status ORDER BY started_at, run_id) AS status,
       count(*) AS attempts
FROM window_runs
GROUP BY ALL
