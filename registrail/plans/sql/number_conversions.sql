-- Each value of the identifier fields as written and as read.
WITH docs AS (FROM raw_documents)
SELECT country, file_name, reading.*
FROM @parts/typed_documents, unnest([
    {column_name: 'business_id', written: written.business_id, value: business_id},
    {column_name: 'entity_id', written: written.entity_id, value: entity_id},
    {column_name: 'dataset_id', written: written.dataset_id, value: dataset_id}
]) AS readings(reading)
WHERE reading.written IS NOT NULL
