-- The typed fields of the rows in `docs`, which the surrounding statement defines.
WITH parsed AS (
    SELECT *,
           try_cast(raw_data AS JSON) AS doc,
           '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?' AS number_form,
           '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)?$' AS time_form,
           struct_pack(
               registration_number := doc ->> '$.registration_number',
               business_id := doc ->> '$.id',
               business_type_slug := doc ->> '$.business_type_slug',
               name := doc ->> '$.name',
               email := doc ->> '$.email',
               phone_number := doc ->> '$.phone_number',
               registration_date := doc ->> '$.registration_date',
               status := doc ->> '$.status',
               verified := doc ->> '$.verified',
               entity_id := doc ->> '$.entity.id',
               entity_type := doc ->> '$.entity.entity_type',
               dataset_id := doc ->> '$.entity.dataset_id',
               entity_inserted_at := doc ->> '$.entity.inserted_at',
               entity_updated_at := doc ->> '$.entity.updated_at',
               entity_uuid := doc ->> '$.entity.uuid'
           ) AS written
    FROM docs
), typed AS (
    SELECT * EXCLUDE (doc, number_form, time_form),
           written.registration_number,
           if(regexp_full_match(written.business_id, number_form),
              try_cast(try_cast(written.business_id AS DECIMAL(38, 0)) AS BIGINT), NULL) AS business_id,
           written.business_type_slug,
           written.name,
           written.email,
           written.phone_number,
           if(regexp_full_match(written.registration_date, '\d{4}-\d\d-\d\d'),
              try_cast(written.registration_date AS DATE), NULL) AS registration_date,
           written.status,
           CASE WHEN lower(written.verified) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(written.verified) IN ('false', 'f', 'no', 'n', '0') THEN false
                WHEN json_type(doc, '$.verified') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(written.verified AS DOUBLE) <> 0 END AS verified,
           if(regexp_full_match(written.entity_id, number_form),
              try_cast(try_cast(written.entity_id AS DECIMAL(38, 0)) AS BIGINT), NULL) AS entity_id,
           written.entity_type,
           if(regexp_full_match(written.dataset_id, number_form),
              try_cast(try_cast(written.dataset_id AS DECIMAL(38, 0)) AS BIGINT), NULL) AS dataset_id,
           try_cast(regexp_extract(written.entity_inserted_at, time_form, 1) AS TIMESTAMP)
               AS entity_inserted_at,
           try_cast(regexp_extract(written.entity_updated_at, time_form, 1) AS TIMESTAMP)
               AS entity_updated_at,
           written.entity_uuid
    FROM parsed
)
SELECT *,
       list_filter([
           {column_name: 'business_id', bad_value: if(business_id IS NULL, written.business_id, NULL)},
           {column_name: 'registration_date', bad_value: if(registration_date IS NULL, written.registration_date, NULL)},
           {column_name: 'verified', bad_value: if(verified IS NULL, written.verified, NULL)},
           {column_name: 'entity_id', bad_value: if(entity_id IS NULL, written.entity_id, NULL)},
           {column_name: 'dataset_id', bad_value: if(dataset_id IS NULL, written.dataset_id, NULL)},
           {column_name: 'entity_inserted_at', bad_value: if(entity_inserted_at IS NULL, written.entity_inserted_at, NULL)},
           {column_name: 'entity_updated_at', bad_value: if(entity_updated_at IS NULL, written.entity_updated_at, NULL)}
       ], lambda field: field.bad_value IS NOT NULL) AS unreadable,
       CASE WHEN registration_number IS NULL THEN 'keyless'
            WHEN len(unreadable) > 0 THEN 'unreadable'
            ELSE 'loadable' END AS verdict
FROM typed
