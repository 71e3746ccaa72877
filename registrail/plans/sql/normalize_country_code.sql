SELECT country_input, country_code, table_name IS NOT NULL AS is_valid, table_name,
       count(DISTINCT (session_id, turn)) AS questions
FROM questions JOIN @route_questions USING (session_id, turn)
GROUP BY ALL
