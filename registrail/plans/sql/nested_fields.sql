WITH docs AS (FROM raw_documents)
SELECT country, file_name,
       written.entity_id,
       written.entity_type,
       written.dataset_id,
       written.entity_inserted_at,
       written.entity_updated_at,
       written.entity_uuid
FROM @parts/typed_documents
