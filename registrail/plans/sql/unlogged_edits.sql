WITH last_written AS (
    FROM business_changes
    QUALIFY committed_at = max(committed_at) OVER (PARTITION BY country, registration_number)
        AND change_action = 'INSERT'
), still_there AS (
    SELECT * EXCLUDE (is_image)
    FROM (
        SELECT * EXCLUDE (change_id, committed_at, change_action, is_update), true AS is_image
        FROM last_written
        UNION ALL BY NAME
        SELECT *, false AS is_image FROM businesses
    )
    GROUP BY ALL
    HAVING count(DISTINCT is_image) = 2
), edited AS (
    SELECT DISTINCT country, registration_number, committed_at AS last_committed_at
    FROM last_written ANTI JOIN still_there USING (country, registration_number)
)
SELECT country, registration_number, last_committed_at, count(stored.country) AS curated_rows,
       if(curated_rows > 0, 'changed', 'removed') AS edit
FROM edited LEFT JOIN businesses stored USING (country, registration_number)
GROUP BY country, registration_number, last_committed_at
