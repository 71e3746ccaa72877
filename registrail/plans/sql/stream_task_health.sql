WITH runs AS (
    SELECT *, row_number() OVER newest_first AS age,
           run_state = 'FAILED' AND NOT bool_or(run_state = 'SUCCEEDED') OVER newest_first AS unresolved
    FROM (SELECT DISTINCT * FROM task_runs)
    WINDOW newest_first AS (PARTITION BY deployment_id, task_name ORDER BY scheduled_time DESC, run_id DESC)
)
SELECT deployment_id, task_name, arg_min(run_id, age) AS last_run_id,
       arg_min(run_state, age) AS last_state,
       max(scheduled_time) FILTER (run_state = 'SUCCEEDED') AS last_success_at,
       count(*) FILTER (unresolved) AS failures_since,
       first(error_message ORDER BY age) FILTER (unresolved) AS last_error
FROM runs
GROUP BY ALL
