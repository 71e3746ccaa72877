WITH raw_feed AS (FROM raw_changes)
SELECT * EXCLUDE (old) FROM @parts/merged_curated
