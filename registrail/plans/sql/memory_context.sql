WITH turns AS (SELECT DISTINCT session_id, turn FROM questions), entries AS (FROM @parts/memory_entries)
SELECT session_id, turn, count(slot)::INT AS entries,
       coalesce(E'\nPrevious Query History:\n' || string_agg(
           E'\nQuery ' || slot || concat(E':\nUser Question: ', e.question, E'\nSQL Used: ', e.sql_text,
                                         E'\nResult Preview:\n', e.preview, E'\n'),
           '' ORDER BY slot), '') AS context
FROM turns LEFT JOIN @parts/recalled USING (session_id, turn)
GROUP BY session_id, turn
