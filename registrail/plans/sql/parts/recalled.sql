-- Each of the `turns` with those `entries` that it has in memory.
SELECT *, (row_number() OVER (PARTITION BY session_id, turn ORDER BY e.turn, e.attempt))::INT AS slot
FROM (
    SELECT t.session_id, t.turn, e
    FROM (SELECT DISTINCT session_id, turn FROM turns) t
    JOIN entries e ON e.session_id = t.session_id AND e.turn < t.turn
    LEFT JOIN @parts/memory_sizes m ON m.session_id = t.session_id
    QUALIFY row_number() OVER (PARTITION BY t.session_id, t.turn ORDER BY e.turn DESC, e.attempt DESC)
        <= coalesce(m.size, 3)
)
