-- Each value of the date fields as written and as read.
WITH docs AS (FROM raw_documents)
SELECT country, file_name, reading.*
FROM @parts/typed_documents, unnest([
    {column_name: 'registration_date', written: written.registration_date, value: registration_date}
]) AS readings(reading)
WHERE reading.written IS NOT NULL
