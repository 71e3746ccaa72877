WITH held AS (
    SELECT 'raw_documents' AS table_name, country,
           try_cast(raw_data AS JSON) ->> '$.registration_number' AS registration_number
    FROM raw_documents
    UNION ALL SELECT 'businesses', country, registration_number FROM businesses
    UNION ALL SELECT 'analysis_businesses', country, registration_number FROM analysis_businesses
)
SELECT *, if(registration_number IS NULL, 'null_key', 'duplicate_key') AS violation, count(*) AS row_count
FROM held
GROUP BY table_name, country, registration_number
HAVING registration_number IS NULL OR row_count > 1
