WITH raw_feed AS (FROM raw_changes), touched AS (
    FROM @parts/merged_curated SEMI JOIN @parts/curated_sources USING (country, registration_number)
)
SELECT country, registration_number, outcome, inserted_at, updated_at, raw_load_timestamp
FROM touched
UNION ALL
SELECT country, registration_number, 'replaced', old.inserted_at, old.updated_at, old.raw_load_timestamp
FROM touched WHERE outcome = 'updated'
