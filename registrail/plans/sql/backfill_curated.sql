WITH docs AS (FROM raw_documents)
SELECT country, registration_number, business_id, business_type_slug, name, email, phone_number,
       registration_date, status, verified, entity_id, entity_type, dataset_id,
       entity_inserted_at, entity_updated_at, entity_uuid,
       TIMESTAMP '2024-03-01' AS inserted_at, NULL::TIMESTAMP AS updated_at,
       load_timestamp AS raw_load_timestamp
FROM @parts/loadable_documents
