WITH updates AS (
    SELECT country, registration_number, committed_at,
           first(label ORDER BY change_id) FILTER (change_action = 'DELETE') AS old_status,
           first(label ORDER BY change_id DESC) FILTER (change_action = 'INSERT') AS new_status
    FROM (SELECT *, nullif(lower(trim(status, E' \t\r\n')), '') AS label FROM business_changes)
    WHERE is_update
    GROUP BY ALL
    HAVING bool_or(change_action = 'DELETE') AND bool_or(change_action = 'INSERT')
)
SELECT country, committed_at::DATE AS change_day, old_status, new_status, count(*) AS transitions,
       count(DISTINCT registration_number) AS businesses
FROM updates
WHERE old_status IS DISTINCT FROM new_status
GROUP BY ALL
