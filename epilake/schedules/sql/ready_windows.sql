SELECT child.trigger_id, child.window_start, child.parent_trigger_id, child.parent_window_start,
       CASE WHEN child.parent_trigger_id NOT IN (SELECT trigger_id FROM window_triggers)
                 THEN 'orphaned'
            WHEN parent.trigger_id IS NULL THEN 'misaligned'
            WHEN status IS NULL THEN 'waiting'
            WHEN status = 'succeeded' THEN 'ready'
            ELSE 'blocked'
       END AS state
FROM $due_windows child
LEFT JOIN $due_windows parent
  ON parent.trigger_id = child.parent_trigger_id AND parent.window_start = child.parent_window_start
LEFT JOIN $window_outcomes outcome
  ON outcome.trigger_id = parent.trigger_id AND outcome.window_start = parent.window_start
WHERE child.parent_trigger_id IS NOT NULL
