-- What goes into each question's prompt.
SELECT DISTINCT session_id, turn, table_name, schema_text, context AS history_text,
       coalesce(trim(question, E' \t\r\n'), '') AS user_message
FROM questions
JOIN @route_questions USING (session_id, turn)
JOIN @memory_context USING (session_id, turn)
JOIN @describe_table USING (table_name)
