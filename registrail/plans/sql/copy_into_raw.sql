SELECT country, file_name, last_modified AS s3_last_modified,
       TIMESTAMP '2024-03-01' AS load_timestamp, raw_data, registration_number
FROM @parts/staged_records
