SELECT country, file_name, strlen(file_text) AS size_bytes, last_modified,
       last_modified >= '2024-02-23' AS in_lookback
FROM @parts/latest_uploads
