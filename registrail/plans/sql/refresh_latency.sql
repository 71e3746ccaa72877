WITH done AS (
    SELECT DISTINCT * FROM task_runs
    WHERE run_state = 'SUCCEEDED' AND started_at IS NOT NULL AND completed_at IS NOT NULL
), starters AS (
    FROM done QUALIFY run_id = min(run_id) OVER (PARTITION BY deployment_id, task_name, started_at)
)
SELECT i.run_id, i.deployment_id, i.scheduled_time, c.run_id AS curated_run_id,
       a.run_id AS analysis_run_id,
       floor((epoch_us(a.completed_at) - epoch_us(i.scheduled_time)) / 1000)::BIGINT AS latency_ms
FROM done i
ASOF LEFT JOIN (FROM starters WHERE task_name = 'raw_to_curated') c
  ON c.deployment_id = i.deployment_id AND i.completed_at <= c.started_at
ASOF LEFT JOIN (FROM starters WHERE task_name = 'curated_to_analysis') a
  ON a.deployment_id = i.deployment_id AND c.completed_at <= a.started_at
WHERE i.task_name = 'stage_to_raw' AND coalesce(i.rows_inserted, 0) + coalesce(i.rows_updated, 0) > 0
