WITH RECURSIVE due AS $due_windows,
reach(trigger_id, window_start, status, at_trigger, at_start, depth) AS (
    SELECT trigger_id, window_start, status, trigger_id, window_start, 0
    FROM $window_outcomes
    WHERE status IN ('failed', 'cancelled')
    UNION ALL
    -- A window has one parent, so a walk can only repeat itself by coming back to its origin.
    SELECT reach.trigger_id, reach.window_start, status, due.trigger_id, due.window_start, depth + 1
    FROM reach JOIN due ON parent_trigger_id = at_trigger AND parent_window_start = at_start
    WHERE due.trigger_id <> reach.trigger_id OR due.window_start <> reach.window_start
)
SELECT trigger_id, window_start, status, count(*) - 1 AS downstream_windows,
       count(DISTINCT at_trigger) FILTER (depth > 0) AS downstream_triggers, max(depth) AS max_depth
FROM reach
GROUP BY ALL
