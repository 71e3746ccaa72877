SELECT country, time_bucket(INTERVAL 5 MINUTE, landed_at) AS window_start, count(*) AS uploads,
       sum(strlen(file_text))::BIGINT AS total_bytes,
       count(*) FILTER (last_modified < landed_at - INTERVAL 7 DAY) AS stale_uploads,
       count(*) FILTER (last_modified > landed_at) AS future_uploads
FROM (SELECT DISTINCT * FROM stage_files)
GROUP BY ALL
