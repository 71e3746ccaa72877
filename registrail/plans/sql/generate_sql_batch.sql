WITH replies AS (
    SELECT DISTINCT * FROM model_replies JOIN @extract_sql USING (session_id, turn, attempt)
    WHERE attempt = 1
)
SELECT session_id, turn, table_name,
       CASE WHEN reply IS NULL THEN 'model_error' WHEN sql_text IS NULL THEN 'no_sql'
            ELSE 'generated' END AS outcome,
       reply, sql_text, call_error
FROM @route_questions q LEFT JOIN replies USING (session_id, turn)
WHERE q.outcome = 'routed'
