WITH docs AS (
    SELECT row_number() OVER (ORDER BY s3_last_modified, file_name) AS change_id,
           load_timestamp AS committed_at, country, raw_data
    FROM @parts/periodic_loads
), start_rows AS (FROM @parts/stored_businesses LIMIT 0)
FROM @parts/commit_by_commit
