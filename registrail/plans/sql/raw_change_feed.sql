WITH merged AS (FROM @parts/merged_raw)
SELECT 'INSERT' AS change_action, outcome = 'updated' AS is_update, * EXCLUDE (outcome, old)
FROM merged WHERE outcome <> 'unchanged'
UNION ALL BY NAME
SELECT 'DELETE' AS change_action, true AS is_update, old.*,
       try_cast(old.raw_data AS JSON) ->> '$.registration_number' AS registration_number
FROM merged WHERE outcome = 'updated'
