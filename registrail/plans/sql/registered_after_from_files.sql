WITH docs AS (SELECT file_name, raw_data FROM @parts/staged_records WHERE country = 'KE')
SELECT registration_number, business_id, business_type_slug, name, email, phone_number,
       registration_date, status, verified, entity_id, entity_type, dataset_id,
       entity_inserted_at, entity_updated_at, entity_uuid, file_name
FROM @parts/loadable_documents
WHERE registration_date > DATE '2020-01-01'
