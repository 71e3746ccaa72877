WITH runs AS (
    SELECT *, lead(scheduled_time) OVER hop AS next_time,
           count(*) FILTER (run_state = 'SUCCEEDED') OVER hop - (run_state = 'SUCCEEDED')::INT AS stretch
    FROM (SELECT DISTINCT * FROM task_runs)
    WINDOW hop AS (PARTITION BY deployment_id, task_name ORDER BY scheduled_time, run_id)
)
SELECT 'failing' AS kind, first(run_id ORDER BY scheduled_time, run_id) AS first_run_id,
       deployment_id, task_name, min(scheduled_time) AS began_at,
       max(scheduled_time) FILTER (run_state = 'SUCCEEDED') AS ended_at,
       count(*) FILTER (run_state = 'FAILED') AS failed_runs
FROM runs
WHERE run_state IN ('SUCCEEDED', 'FAILED')
GROUP BY deployment_id, task_name, stretch
HAVING failed_runs >= 2
UNION ALL
SELECT 'idle', run_id, deployment_id, task_name, scheduled_time, next_time, 0
FROM runs
WHERE task_name = 'stage_to_raw' AND next_time > scheduled_time + INTERVAL 5 MINUTE
