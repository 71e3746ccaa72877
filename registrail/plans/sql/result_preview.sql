SELECT session_id, turn, attempt, row_count, least(row_count, 5) AS preview_rows, preview,
       row_count > 5 AS truncated
FROM @parts/memory_entries
