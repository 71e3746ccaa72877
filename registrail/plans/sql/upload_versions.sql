SELECT upload_id, country, file_name, last_modified,
       row_number() OVER (file ORDER BY last_modified DESC, landed_at DESC, upload_id DESC) AS version_rank,
       row_number() OVER (file ORDER BY landed_at DESC, upload_id DESC) = 1 AS is_current
FROM (SELECT DISTINCT * FROM stage_files)
WINDOW file AS (PARTITION BY country, file_name)
