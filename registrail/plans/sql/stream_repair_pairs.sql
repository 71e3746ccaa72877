SELECT DISTINCT f.session_id, f.turn, f.logged_at AS failed_at,
       CASE WHEN r.ok IS NULL THEN 'missing' WHEN r.ok THEN 'repaired'
            WHEN r.sql_text IS NULL THEN 'no_fix' ELSE 'failed_again' END AS outcome,
       r.sql_text AS repair_sql, r.logged_at AS repair_at
FROM query_log f
LEFT JOIN query_log r
  ON r.session_id = f.session_id AND r.turn = f.turn AND r.attempt = 2
 AND r.logged_at BETWEEN f.logged_at AND f.logged_at + INTERVAL 10 MINUTE
WHERE f.attempt = 1 AND NOT f.ok AND f.sql_text IS NOT NULL
