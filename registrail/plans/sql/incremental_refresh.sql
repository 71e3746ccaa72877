WITH raw_feed AS (
    FROM raw_changes
    UNION ALL BY NAME
    SELECT row_number() OVER (ORDER BY s3_last_modified, file_name) AS change_id,
           TIMESTAMP '9999-01-01' AS committed_at, 'INSERT' AS change_action, country, file_name, raw_data
    FROM @merge_raw_files WHERE outcome <> 'unchanged'
), curated_feed AS (
    FROM business_changes
    UNION ALL BY NAME
    SELECT row_number() OVER (ORDER BY inserted_at NULLS FIRST, entity_uuid NULLS FIRST) AS change_id,
           TIMESTAMP '9999-01-01' AS committed_at, 'INSERT' AS change_action, * EXCLUDE (outcome, old)
    FROM @parts/merged_curated WHERE outcome <> 'unchanged'
), images AS (FROM @parts/last_images)
SELECT * EXCLUDE (outcome) FROM @parts/overwritten_analysis
