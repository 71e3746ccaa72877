SELECT country, status, count(*) FILTER (change_action = 'INSERT') AS entered,
       count(*) FILTER (change_action = 'DELETE') AS exited, entered - exited AS net_change,
       max(committed_at) AS last_change_at
FROM business_changes
GROUP BY country, status
