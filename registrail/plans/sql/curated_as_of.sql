WITH later AS (FROM business_changes WHERE committed_at > '2024-02-08')
SELECT *, false AS restored FROM businesses ANTI JOIN later USING (country, registration_number)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, committed_at, change_action, is_update), true AS restored
FROM later
QUALIFY change_action = 'DELETE'
    AND committed_at = min(committed_at) OVER (PARTITION BY country, registration_number)
