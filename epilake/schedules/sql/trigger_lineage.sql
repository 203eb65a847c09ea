WITH RECURSIVE walk(trigger_id, path, parent, own_offset, total) AS (
    SELECT trigger_id, [trigger_id], parent_trigger_id, offset_seconds, 0::BIGINT
    FROM window_triggers
    UNION ALL
    SELECT walk.trigger_id, list_append(path, up.trigger_id), up.parent_trigger_id,
           up.offset_seconds, total + coalesce(own_offset, 0)
    FROM walk JOIN window_triggers up ON up.trigger_id = parent
    WHERE NOT list_contains(path, parent)
)
SELECT trigger_id,
       CASE WHEN parent IS NULL THEN 'rooted'
            WHEN list_contains(path, parent) THEN 'circular'
            ELSE 'orphaned'
       END AS state,
       if(parent IS NULL, path[-1], NULL) AS root_trigger_id,
       if(parent IS NULL, len(path) - 1, NULL)::INT AS depth,
       if(parent IS NULL, total, NULL) AS total_offset_seconds
FROM walk
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY trigger_id)
