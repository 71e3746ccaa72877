SELECT *, count(*) OVER business AS copies
FROM businesses
WINDOW business AS (PARTITION BY country, registration_number)
QUALIFY row_number() OVER (
    business ORDER BY coalesce(updated_at, inserted_at) DESC, business_id DESC,
        business_type_slug DESC, name DESC, email DESC, phone_number DESC, registration_date DESC,
        status DESC, verified DESC, entity_id DESC, entity_type DESC, dataset_id DESC,
        entity_inserted_at DESC, entity_updated_at DESC, entity_uuid DESC, inserted_at DESC,
        updated_at DESC, raw_load_timestamp DESC) = 1
