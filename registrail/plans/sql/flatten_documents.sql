WITH docs AS (FROM raw_documents)
SELECT country, file_name, load_timestamp,
       registration_number, business_id, business_type_slug, name, email, phone_number,
       registration_date, status, verified, entity_id, entity_type, dataset_id,
       entity_inserted_at, entity_updated_at, entity_uuid,
       len(unreadable)::INT AS unreadable_count, verdict
FROM @parts/typed_documents
