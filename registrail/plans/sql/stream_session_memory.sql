SELECT session_id, (row_number() OVER (PARTITION BY session_id ORDER BY turn, attempt))::INT AS slot,
       turn, attempt, question, sql_text, preview
FROM (
    FROM @parts/memory_entries LEFT JOIN @parts/memory_sizes USING (session_id)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY turn DESC, attempt DESC) <= coalesce(size, 3)
)
