WITH drifting AS (
    SELECT child.trigger_id, child.parent_trigger_id,
           coalesce(child.offset_seconds, 0) AS given_offset,
           child.window_seconds % parent.window_seconds = 0 AS aligns_all_windows,
           parent.window_seconds * 1000000 AS length,
           epoch_us(child.start_time) + given_offset * 1000000 - epoch_us(parent.start_time) AS gap,
           (gap % length + length) % length AS drift
    FROM window_triggers child
    JOIN window_triggers parent ON parent.trigger_id = child.parent_trigger_id
    WHERE parent.window_seconds > 0
)
SELECT trigger_id, parent_trigger_id, due_windows, given_offset AS offset_seconds,
       (given_offset * 1000000 - drift) / 1000000 AS suggested_offset_seconds, aligns_all_windows
FROM drifting
JOIN (SELECT trigger_id, count(*) AS due_windows FROM $due_windows GROUP BY ALL) USING (trigger_id)
WHERE drift > 0
