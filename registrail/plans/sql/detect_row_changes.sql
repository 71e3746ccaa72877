WITH raw_feed AS (FROM raw_changes), pairs AS (
    SELECT country, registration_number, to_json(t) AS stored, to_json(s) AS offered,
           unnest(list_append(json_keys(to_json(t.tracked)), 'entity_uuid')) AS column_name
    FROM @parts/stored_businesses t JOIN @parts/curated_sources s USING (country, registration_number)
)
SELECT country, registration_number, column_name, count(*) AS differing_rows,
       count(*) FILTER ((stored -> 'compared' ->> column_name) <> (offered -> 'compared' ->> column_name))
           AS detected_rows
FROM pairs
WHERE (stored ->> column_name) IS DISTINCT FROM (offered ->> column_name)
GROUP BY country, registration_number, column_name
