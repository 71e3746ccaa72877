-- The rows in `start_rows` after merging the new images in `docs` one commit at a time.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT country, registration_number, committed_at, tracked, compared,
           row_number() OVER (PARTITION BY country, registration_number ORDER BY committed_at) AS step
    FROM (
        FROM @parts/loadable_documents
        QUALIFY change_id = max(change_id) OVER (PARTITION BY country, registration_number, committed_at)
    )
), states AS (
    FROM (
        SELECT country, registration_number, tracked, compared, entity_uuid, inserted_at, updated_at,
               raw_load_timestamp, 0 AS step
        FROM start_rows
        UNION ALL
        SELECT country, registration_number, tracked, compared, NULL, committed_at, NULL,
               committed_at, step
        FROM steps ANTI JOIN start_rows USING (country, registration_number)
        WHERE step = 1
    )
    UNION ALL
    SELECT t.country, t.registration_number,
           if(s.compared = t.compared, t.tracked, s.tracked), s.compared, t.entity_uuid, t.inserted_at,
           if(s.compared = t.compared, t.updated_at, s.committed_at),
           if(s.compared = t.compared, t.raw_load_timestamp, s.committed_at), s.step
    FROM states t JOIN steps s
      ON s.country = t.country AND s.registration_number = t.registration_number AND s.step = t.step + 1
)
SELECT country, registration_number, unnest(tracked), entity_uuid, inserted_at, updated_at,
       raw_load_timestamp
FROM (FROM states QUALIFY step = max(step) OVER (PARTITION BY country, registration_number))
