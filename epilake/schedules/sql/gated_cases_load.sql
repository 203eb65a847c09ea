WITH gated AS (
    SELECT *, EXISTS (
               SELECT 1 FROM window_runs JOIN window_triggers USING (trigger_id)
               WHERE status = 'succeeded' AND parent_trigger_id IS NULL
                 AND window_triggers.source = counts.source
                 AND window_start <= landed_at AND landed_at < window_end
           ) AS released
    FROM $case_counts counts
)
SELECT country_code, reported_date,
       count(*) FILTER (released) AS released_rows, count(*) FILTER (NOT released) AS held_rows,
       sum(case_amount) FILTER (released)::BIGINT AS cases,
       sum(death_amount) FILTER (released)::BIGINT AS deaths
FROM gated
GROUP BY ALL
