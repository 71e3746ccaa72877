SELECT country, file_name, s3_last_modified AS modified_at, load_timestamp AS loaded_at,
       strlen(raw_data) AS size_bytes
FROM raw_documents
