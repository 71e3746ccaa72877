SELECT run_id, row_number() OVER (ORDER BY scheduled_time DESC, run_id DESC) AS run_rank,
       deployment_id, task_name, scheduled_time, run_state,
       floor((epoch_us(completed_at) - epoch_us(started_at)) / 1000)::BIGINT AS duration_ms,
       rows_inserted, rows_updated, error_message
FROM (SELECT DISTINCT * FROM task_runs)
