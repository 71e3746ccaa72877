-- The records of every distinct upload, with their registration numbers.
SELECT * EXCLUDE (line_text, line_kind),
       trim(line_text, E' \t\r\n') AS raw_data,
       try_cast(line_text AS JSON) ->> '$.registration_number' AS registration_number,
       row_number() OVER (PARTITION BY upload_id ORDER BY line_number) = 1 AS is_first
FROM @parts/upload_lines
WHERE line_kind = 'record'
