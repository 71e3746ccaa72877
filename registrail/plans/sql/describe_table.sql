SELECT table_name, count(*)::INT AS column_count,
       string_agg(column_name || ' (' || data_type || ')', E'\n' ORDER BY ordinal) AS schema_text
FROM table_columns
GROUP BY table_name
