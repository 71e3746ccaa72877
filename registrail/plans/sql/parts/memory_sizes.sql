-- The sessions that typed a whole number as their memory size.
SELECT session_id, try_cast(trim(memory_size, E' \t\r\n') AS DOUBLE) AS size
FROM agent_sessions
WHERE regexp_full_match(trim(memory_size, E' \t\r\n'), '[+-]?[0-9]+')
