WITH countries AS (
    SELECT country FROM raw_changes
    UNION SELECT country FROM business_changes
    UNION SELECT table_name[:2] FROM table_columns WHERE regexp_full_match(table_name, '[A-Z]{2}_DATA')
), pending AS (
    SELECT 'raw_to_curated' AS task_name, country, committed_at, change_action
    FROM raw_changes WHERE committed_at > '2024-02-14'
    UNION ALL
    SELECT 'curated_to_analysis', country, committed_at, change_action
    FROM business_changes WHERE committed_at > '2024-02-09'
)
SELECT task_name, country, count(committed_at) > 0 AS should_run, count(committed_at) AS pending_rows,
       count(*) FILTER (change_action = 'INSERT') AS pending_inserts,
       count(DISTINCT committed_at) AS pending_commits, min(committed_at) AS oldest_pending
FROM (SELECT country, unnest(['raw_to_curated', 'curated_to_analysis']) AS task_name FROM countries)
LEFT JOIN pending USING (task_name, country)
GROUP BY ALL
