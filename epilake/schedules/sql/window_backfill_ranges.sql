WITH open_windows AS (
    SELECT *, number - row_number() OVER (PARTITION BY trigger_id ORDER BY number) AS stretch
    FROM $due_windows LEFT JOIN $window_outcomes USING (trigger_id, window_start)
    WHERE status IS NULL OR status NOT IN ('succeeded', 'running')
)
SELECT trigger_id, min(window_start) AS range_start, max(window_end) AS range_end,
       count(*) AS windows, count(*) - count(status) AS never_run,
       coalesce(sum(attempts), 0)::BIGINT AS attempts
FROM open_windows
GROUP BY trigger_id, stretch
