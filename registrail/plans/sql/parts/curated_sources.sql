-- The document that each business takes from the changes in `raw_feed`.
WITH docs AS (
    FROM raw_feed
    QUALIFY committed_at = max(committed_at) OVER (PARTITION BY country, file_name)
        AND change_action = 'INSERT'
)
FROM @parts/loadable_documents
QUALIFY row_number() OVER (
    PARTITION BY country, registration_number ORDER BY committed_at DESC, change_id DESC) = 1
