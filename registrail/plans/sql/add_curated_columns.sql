WITH docs AS (FROM raw_documents), sources AS (
    SELECT country, registration_number,
           try_cast(raw_data AS JSON) ->> '$.address.town' AS town,
           try_cast(raw_data AS JSON) ->> '$.tax_status' AS tax_status
    FROM @parts/typed_documents
    WHERE verdict = 'loadable'
    QUALIFY row_number() OVER (
        PARTITION BY country, registration_number
        ORDER BY load_timestamp DESC, file_name DESC, town DESC NULLS LAST, tax_status DESC NULLS LAST
    ) = 1
), described AS (
    SELECT string_agg(column_name || ' (' || CASE column_type
               WHEN 'VARCHAR' THEN 'STRING' WHEN 'TIMESTAMP' THEN 'TIMESTAMP_NTZ' ELSE column_type
           END || ')', chr(10))
    FROM (DESCRIBE SELECT * EXCLUDE (country), '' AS town, '' AS tax_status FROM businesses)
)
SELECT country || '_DATA' AS table_name, (FROM described) AS schema_text, town, tax_status,
       count(*) AS n
FROM businesses LEFT JOIN sources USING (country, registration_number)
WHERE regexp_full_match(country, '[A-Z]{2}')
GROUP BY country, town, tax_status
