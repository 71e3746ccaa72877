-- The new image that each business has in its last commit of `curated_feed`, if it has one.
SELECT * EXCLUDE (change_id, committed_at, change_action, is_update)
FROM (
    FROM curated_feed
    QUALIFY committed_at = max(committed_at) OVER (PARTITION BY country, registration_number)
)
WHERE change_action = 'INSERT'
QUALIFY change_id = max(change_id) OVER (PARTITION BY country, registration_number)
