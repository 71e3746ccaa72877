-- The logged attempts that are remembered.
SELECT DISTINCT session_id, turn, attempt, question, sql_text, len(result_rows)::INT AS row_count,
       array_to_string([coalesce(line, '') FOR line IN result_rows[:5]], E'\n') AS preview
FROM query_log
WHERE ok AND len(result_rows) > 0
