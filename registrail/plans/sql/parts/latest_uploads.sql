-- The upload that each file currently holds.
SELECT * FROM stage_files
QUALIFY row_number() OVER (PARTITION BY country, file_name ORDER BY landed_at DESC, upload_id DESC) = 1
