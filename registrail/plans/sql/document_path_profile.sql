WITH RECURSIVE nodes AS (
    SELECT row_number() OVER () AS document, load_timestamp, '$' AS json_path,
           try_cast(raw_data AS JSON) AS node
    FROM raw_documents WHERE json_valid(raw_data)
    UNION ALL
    SELECT document, load_timestamp, json_path || '.' || member,
           json_extract(node, '/' || replace(replace(member, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(node)) AS member FROM nodes WHERE json_type(node) = 'OBJECT')
)
SELECT json_path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(node)) END AS value_kind,
       count(DISTINCT document) AS documents,
       min(load_timestamp) AS first_loaded, max(load_timestamp) AS last_loaded,
       json_path IN ('$.registration_number', '$.id', '$.business_type_slug', '$.name', '$.email',
                     '$.phone_number', '$.registration_date', '$.status', '$.verified', '$.entity.id',
                     '$.entity.entity_type', '$.entity.dataset_id', '$.entity.inserted_at',
                     '$.entity.updated_at', '$.entity.uuid') AS is_mapped
FROM nodes
GROUP BY ALL
