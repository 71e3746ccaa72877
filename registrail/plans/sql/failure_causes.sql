WITH attempts AS (
    SELECT DISTINCT session_id, turn, attempt, ok, sql_text, coalesce(error_message, '') AS error
    FROM query_log
)
SELECT trim(regexp_replace(
           regexp_replace(tried.error, '''[^'']*''|`[^`]*`|\b\d+\b', '?', 'g'),
           '[ \t\r\n]+', ' ', 'g'), ' ') AS cause,
       count(*) AS failures,
       count(*) FILTER (repair.ok) AS repaired,
       repaired / failures AS repair_rate,
       min(tried.error) AS example
FROM attempts tried
LEFT JOIN (FROM attempts WHERE attempt = 2) repair USING (session_id, turn)
WHERE tried.attempt = 1 AND NOT tried.ok AND tried.sql_text IS NOT NULL
GROUP BY cause
