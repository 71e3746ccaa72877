WITH points AS (
    SELECT DISTINCT run_id, task_name, rows_inserted + rows_updated AS x,
           (epoch_us(completed_at) - epoch_us(started_at)) / 1000 AS y
    FROM task_runs
    WHERE run_state = 'SUCCEEDED' AND x IS NOT NULL AND y IS NOT NULL
)
SELECT task_name, count(*) AS runs,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS fixed_ms,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS ms_per_row,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY task_name
