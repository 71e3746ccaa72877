WITH docs AS (FROM raw_documents)
SELECT country, file_name,
       written.registration_number,
       written.business_id,
       written.business_type_slug,
       written.name,
       written.email,
       written.phone_number,
       written.registration_date,
       written.status,
       written.verified
FROM @parts/typed_documents
