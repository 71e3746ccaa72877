WITH compared AS (
    SELECT country, landed_at::DATE AS landed_day, file_text = lag(file_text) OVER file AS same_text,
           last_modified = lag(last_modified) OVER file AS same_time
    FROM (SELECT DISTINCT * FROM stage_files)
    WINDOW file AS (PARTITION BY country, file_name ORDER BY landed_at, upload_id)
)
SELECT country, landed_day, count(*) AS uploads, count(*) FILTER (same_text IS NULL) AS new_files,
       count(*) FILTER (same_text) AS resent,
       count(*) FILTER (NOT same_text AND NOT same_time) AS changed,
       count(*) FILTER (NOT same_text AND same_time) AS hidden
FROM compared
GROUP BY ALL
