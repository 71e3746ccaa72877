-- Each value of the text fields as written and as read.
WITH docs AS (FROM raw_documents)
SELECT country, file_name, reading.*
FROM @parts/typed_documents, unnest([
    {column_name: 'registration_number', written: written.registration_number, value: registration_number},
    {column_name: 'business_type_slug', written: written.business_type_slug, value: business_type_slug},
    {column_name: 'name', written: written.name, value: name},
    {column_name: 'email', written: written.email, value: email},
    {column_name: 'phone_number', written: written.phone_number, value: phone_number},
    {column_name: 'status', written: written.status, value: status},
    {column_name: 'entity_type', written: written.entity_type, value: entity_type},
    {column_name: 'entity_uuid', written: written.entity_uuid, value: entity_uuid}
]) AS readings(reading)
WHERE reading.written IS NOT NULL
