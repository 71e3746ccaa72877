WITH commits AS (
    SELECT country, registration_number, committed_at AS valid_from,
           max(change_id) FILTER (change_action = 'INSERT') AS change_id
    FROM business_changes GROUP BY ALL
), periods AS (
    SELECT change_id, (count(change_id) OVER business)::INT AS version, valid_from,
           lead(valid_from) OVER business AS valid_to,
           lead(if(change_id IS NULL, 'delete', 'update')) OVER business AS ended_by
    FROM commits
    WINDOW business AS (PARTITION BY country, registration_number ORDER BY valid_from)
)
SELECT * EXCLUDE (change_id, committed_at, change_action, is_update)
FROM business_changes JOIN periods USING (change_id)
