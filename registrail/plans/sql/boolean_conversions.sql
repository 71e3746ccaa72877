-- Each value of the boolean fields as written and as read.
WITH docs AS (FROM raw_documents)
SELECT country, file_name, reading.*
FROM @parts/typed_documents, unnest([
    {column_name: 'verified', written: written.verified, value: verified}
]) AS readings(reading)
WHERE reading.written IS NOT NULL
