SELECT * REPLACE (count(DISTINCT change_action) OVER (PARTITION BY country, file_name) = 2 AS is_update)
FROM (
    FROM raw_changes
    WHERE committed_at > '2024-02-14'
    WINDOW file AS (PARTITION BY country, file_name)
    QUALIFY committed_at = CASE change_action WHEN 'DELETE' THEN min(committed_at) OVER file
                                              WHEN 'INSERT' THEN max(committed_at) OVER file END
)
