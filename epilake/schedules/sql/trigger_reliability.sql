WITH tried AS (
    SELECT trigger_id, count(*) AS attempts, min(started_at) AS first_try,
           min(started_at) FILTER (status = 'succeeded') AS first_success,
           min(epoch_us(ended_at) - epoch_us(window_end)) FILTER (status = 'succeeded') / 3.6e9
               AS waited
    FROM window_runs
    GROUP BY trigger_id, window_start
)
SELECT trigger_id, count(*) AS windows_tried, sum(attempts)::BIGINT AS attempts,
       count(*) FILTER (first_success = first_try) AS succeeded_at_once,
       count(*) FILTER (first_success > first_try) AS succeeded_on_retry,
       count(*) FILTER (first_success IS NULL) AS never_succeeded,
       avg(waited) AS mean_hours_to_data, max(waited) AS max_hours_to_data
FROM tried
GROUP BY trigger_id
