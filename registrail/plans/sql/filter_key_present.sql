SELECT * EXCLUDE (raw_data), try_cast(raw_data AS JSON) ->> '$.registration_number' AS registration_number
FROM raw_documents
WHERE registration_number IS NOT NULL
