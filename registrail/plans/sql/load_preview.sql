SELECT DISTINCT country, file_name, last_modified AS s3_last_modified,
       TIMESTAMP '2024-03-01' AS load_timestamp
FROM @filter_recent_files LEFT JOIN raw_documents t USING (country, file_name)
WHERE t.load_timestamp IS NULL OR t.s3_last_modified <> last_modified
