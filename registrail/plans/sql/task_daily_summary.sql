SELECT task_name, scheduled_time::DATE AS run_day, count(*) AS runs,
       count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (run_state = 'FAILED') AS failed,
       count(*) FILTER (run_state = 'SKIPPED') AS skipped,
       coalesce(sum(rows_inserted) FILTER (run_state = 'SUCCEEDED'), 0)::BIGINT AS rows_inserted,
       coalesce(sum(rows_updated) FILTER (run_state = 'SUCCEEDED'), 0)::BIGINT AS rows_updated,
       failed / nullif(succeeded + failed, 0) AS failure_rate, max(duration_ms) AS max_duration_ms
FROM @run_history
GROUP BY task_name, run_day
