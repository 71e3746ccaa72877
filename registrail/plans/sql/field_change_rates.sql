WITH updates AS (
    SELECT country,
           arg_min(to_json(image), change_id) FILTER (change_action = 'DELETE') AS old,
           arg_max(to_json(image), change_id) FILTER (change_action = 'INSERT') AS new
    FROM business_changes image
    WHERE is_update
    GROUP BY country, registration_number, committed_at
), compared AS (
    SELECT country, list_filter([
               'business_id', 'business_type_slug', 'name', 'email', 'phone_number',
               'registration_date', 'status', 'verified', 'entity_id', 'entity_type', 'dataset_id',
               'entity_inserted_at', 'entity_updated_at', 'entity_uuid'
           ], lambda field: (old ->> field) IS DISTINCT FROM (new ->> field)) AS changed
    FROM updates
    WHERE old IS NOT NULL AND new IS NOT NULL
)
SELECT country, column_name, count(*) AS updates, count(*) FILTER (len(changed) = 1) AS sole_change
FROM (SELECT *, unnest(changed) AS column_name FROM compared)
GROUP BY country, column_name
