WITH turns AS (FROM query_log), entries AS (FROM @parts/memory_entries)
SELECT session_id, turn, slot, e.turn AS remembered_turn, e.attempt AS remembered_attempt
FROM @parts/recalled
