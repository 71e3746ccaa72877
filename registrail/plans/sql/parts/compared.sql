-- The rows in `subjects`, each with its tracked fields as stored and as the merge compares them.
SELECT *,
       struct_pack(business_id, business_type_slug, name, email, phone_number, registration_date,
                   status, verified, entity_id, entity_type, dataset_id, entity_inserted_at,
                   entity_updated_at) AS tracked,
       struct_pack(
           business_id := coalesce(business_id, -1),
           business_type_slug := coalesce(business_type_slug, 'X'),
           name := coalesce(name, 'X'),
           email := coalesce(email, 'X'),
           phone_number := coalesce(phone_number, 'X'),
           registration_date := coalesce(registration_date, DATE '1900-01-01'),
           status := coalesce(status, 'X'),
           verified := coalesce(verified, false),
           entity_id := coalesce(entity_id, -1),
           entity_type := coalesce(entity_type, 'X'),
           dataset_id := coalesce(dataset_id, -1),
           entity_inserted_at := coalesce(entity_inserted_at, TIMESTAMP '1900-01-01'),
           entity_updated_at := coalesce(entity_updated_at, TIMESTAMP '1900-01-01')
       ) AS compared
FROM subjects
