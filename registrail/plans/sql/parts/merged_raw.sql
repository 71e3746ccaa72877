-- The raw table after one ingest run; `old` is each row as it was.
WITH sources AS (
    FROM @parts/staged_records WHERE is_first AND last_modified >= '2024-02-23'
), paired AS (
    SELECT country, file_name, t AS old, s.last_modified, s.raw_data AS offered,
           CASE WHEN t.load_timestamp IS NULL THEN 'inserted'
                WHEN t.s3_last_modified <> s.last_modified THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM raw_documents t FULL JOIN sources s USING (country, file_name)
)
SELECT country, file_name,
       if(outcome = 'unchanged', old.s3_last_modified, last_modified) AS s3_last_modified,
       if(outcome = 'unchanged', old.load_timestamp, TIMESTAMP '2024-03-01') AS load_timestamp,
       if(outcome = 'unchanged', old.raw_data, offered) AS raw_data,
       try_cast(raw_data AS JSON) ->> '$.registration_number' AS registration_number,
       outcome, old
FROM paired
