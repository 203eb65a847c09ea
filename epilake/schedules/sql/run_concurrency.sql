WITH occupied AS (
    SELECT run_id,
           unnest(range(date_trunc('second', started_at), ended_at, INTERVAL 1 SECOND)) AS instant
    FROM window_runs
    WHERE ended_at > started_at
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY instant) AS running FROM occupied
)
SELECT instant::DATE AS run_date, count(DISTINCT run_id) AS runs, max(running) AS peak_runs,
       count(*) AS run_seconds
FROM counted
GROUP BY run_date
