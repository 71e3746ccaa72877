WITH raw_feed AS (FROM raw_changes), merged AS (FROM @parts/merged_curated)
SELECT 'INSERT' AS change_action, outcome = 'updated' AS is_update, * EXCLUDE (outcome, old)
FROM merged WHERE outcome <> 'unchanged'
UNION ALL BY NAME
SELECT 'DELETE' AS change_action, true AS is_update, old.* EXCLUDE (tracked, compared)
FROM merged WHERE outcome = 'updated'
