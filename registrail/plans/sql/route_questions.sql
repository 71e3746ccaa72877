SELECT *, CASE WHEN table_name IS NULL THEN 'invalid_code'
               WHEN table_name IN (SELECT table_name FROM table_columns) THEN 'routed'
               ELSE 'unknown_table' END AS outcome
FROM (
    SELECT DISTINCT session_id, turn, upper(trim(country_input, E' \t\r\n')) AS country_code,
           if(regexp_full_match(country_code, '[A-Z]{2}'), country_code || '_DATA', NULL) AS table_name
    FROM questions
)
