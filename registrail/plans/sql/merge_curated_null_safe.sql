WITH raw_feed AS (FROM raw_changes), paired AS (
    SELECT country, registration_number, t, s,
           CASE WHEN t.compared IS NULL THEN 'inserted'
                WHEN s.compared IS NULL THEN 'unchanged'
                WHEN s.tracked IS DISTINCT FROM t.tracked THEN 'updated'
                WHEN s.entity_uuid IS DISTINCT FROM t.entity_uuid THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM @parts/stored_businesses t
    FULL JOIN @parts/curated_sources s USING (country, registration_number)
)
SELECT country, registration_number,
       unnest(if(outcome = 'unchanged', t.tracked, s.tracked)),
       if(outcome = 'unchanged', t.entity_uuid, s.entity_uuid) AS entity_uuid,
       if(outcome = 'inserted', TIMESTAMP '2024-03-01', t.inserted_at) AS inserted_at,
       if(outcome = 'updated', TIMESTAMP '2024-03-01', t.updated_at) AS updated_at,
       if(outcome = 'unchanged', t.raw_load_timestamp, TIMESTAMP '2024-03-01') AS raw_load_timestamp,
       outcome
FROM paired
