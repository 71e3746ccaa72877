-- What goes into each repair request.
SELECT DISTINCT session_id, turn, country || '_DATA' AS table_name,
       coalesce(schema_text, '') AS schema_text, sql_text, coalesce(error_message, '') AS error_message,
       EXISTS (FROM query_log r WHERE r.session_id = f.session_id AND r.turn = f.turn AND r.attempt = 2)
           AS retried
FROM query_log f LEFT JOIN @describe_table d ON d.table_name = country || '_DATA'
WHERE attempt = 1 AND NOT ok AND sql_text IS NOT NULL
