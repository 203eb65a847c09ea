-- Every due window, with the start of the parent's window that it waits for.
WITH numbered AS (
    SELECT *, unnest(range((epoch_us(due_until) - epoch_us(start_time))
                           // 1000000 // window_seconds)) AS number
    FROM window_triggers
    WHERE window_seconds > 0
)
SELECT trigger_id, parent_trigger_id, number,
       start_time + to_microseconds(number * window_seconds * 1000000) AS window_start,
       window_start + to_microseconds(window_seconds * 1000000) AS window_end,
       window_start + to_microseconds(coalesce(offset_seconds, 0) * 1000000) AS parent_window_start
FROM numbered
