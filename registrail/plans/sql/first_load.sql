WITH docs AS (SELECT country, raw_data FROM @parts/staged_records)
SELECT country, registration_number, business_id, business_type_slug, name, email, phone_number,
       registration_date, status, verified, entity_id, entity_type, dataset_id,
       entity_inserted_at, entity_updated_at, entity_uuid,
       TIMESTAMP '2024-03-01 01:00' AS inserted_at, NULL::TIMESTAMP AS updated_at,
       TIMESTAMP '2024-03-01' AS raw_load_timestamp
FROM @parts/loadable_documents
