WITH files AS (
    SELECT country, file_name, upload_id, landed_at, last_modified,
           count(load_timestamp) AS raw_rows, count(s3_last_modified) AS timed_rows,
           bool_or(s3_last_modified IS DISTINCT FROM last_modified) AS behind,
           max(load_timestamp) AS loaded_at
    FROM @parts/latest_uploads FULL JOIN raw_documents USING (country, file_name)
    GROUP BY ALL
)
SELECT country, file_name, last_modified, raw_rows,
       CASE WHEN upload_id IS NULL THEN 'not_staged'
            WHEN upload_id NOT IN (SELECT upload_id FROM @parts/staged_records) THEN 'no_record'
            WHEN timed_rows < raw_rows THEN 'null_time'
            WHEN behind AND last_modified >= '2024-02-23' THEN 'pending'
            WHEN behind THEN 'missed'
            WHEN landed_at > loaded_at THEN 'same_time_overwrite'
            ELSE 'in_sync' END AS sync_state
FROM files
