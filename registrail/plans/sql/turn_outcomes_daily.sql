WITH log AS (SELECT DISTINCT * FROM query_log), turns AS (
    SELECT f.country, f.logged_at::DATE AS asked_day,
           CASE WHEN f.ok THEN 'answered' WHEN f.sql_text IS NULL THEN 'no_sql'
                WHEN r.ok THEN 'repaired' ELSE 'failed' END AS outcome,
           coalesce(f.elapsed_ms, 0) + coalesce(r.elapsed_ms, 0) AS elapsed
    FROM log f LEFT JOIN (FROM log WHERE attempt = 2) r USING (session_id, turn)
    WHERE f.attempt = 1
)
SELECT country, asked_day, count(*) AS turns, count(*) FILTER (outcome = 'answered') AS answered,
       count(*) FILTER (outcome = 'no_sql') AS no_sql, count(*) FILTER (outcome = 'repaired') AS repaired,
       count(*) FILTER (outcome = 'failed') AS failed,
       repaired / nullif(repaired + failed, 0) AS repair_rate, sum(elapsed)::BIGINT AS elapsed_ms
FROM turns
GROUP BY country, asked_day
