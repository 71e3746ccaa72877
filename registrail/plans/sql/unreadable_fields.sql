WITH docs AS (FROM raw_documents)
SELECT country, file_name, registration_number, unnest(unreadable, recursive := true)
FROM @parts/typed_documents
