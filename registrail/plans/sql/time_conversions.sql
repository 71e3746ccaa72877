-- Each value of the time fields as written and as read.
WITH docs AS (FROM raw_documents)
SELECT country, file_name, reading.*
FROM @parts/typed_documents, unnest([
    {column_name: 'entity_inserted_at', written: written.entity_inserted_at, value: entity_inserted_at},
    {column_name: 'entity_updated_at', written: written.entity_updated_at, value: entity_updated_at}
]) AS readings(reading)
WHERE reading.written IS NOT NULL
