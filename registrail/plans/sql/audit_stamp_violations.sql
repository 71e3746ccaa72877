SELECT country, registration_number, violation, inserted_at, updated_at, raw_load_timestamp
FROM businesses, unnest([
    if(inserted_at IS NULL, 'missing_inserted_at', NULL),
    if(raw_load_timestamp IS NULL, 'missing_load_time', NULL),
    if(updated_at < inserted_at, 'updated_before_inserted', NULL),
    if(updated_at <> raw_load_timestamp, 'load_differs_from_update', NULL),
    if(updated_at IS NULL AND raw_load_timestamp > inserted_at, 'loaded_after_insert', NULL)
]) AS rules(violation)
WHERE violation IS NOT NULL
