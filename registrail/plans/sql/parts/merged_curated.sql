-- The curated table after merging `raw_feed`; `old` is each row as it was.
WITH paired AS (
    SELECT country, registration_number, t AS old, s.tracked AS offered,
           CASE WHEN t.compared IS NULL THEN 'inserted'
                WHEN s.compared <> t.compared THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM @parts/stored_businesses t
    FULL JOIN @parts/curated_sources s USING (country, registration_number)
)
SELECT country, registration_number,
       unnest(if(outcome = 'unchanged', old.tracked, offered)),
       old.entity_uuid,
       if(outcome = 'inserted', TIMESTAMP '2024-03-01', old.inserted_at) AS inserted_at,
       if(outcome = 'updated', TIMESTAMP '2024-03-01', old.updated_at) AS updated_at,
       if(outcome = 'unchanged', old.raw_load_timestamp, TIMESTAMP '2024-03-01') AS raw_load_timestamp,
       outcome, old
FROM paired
