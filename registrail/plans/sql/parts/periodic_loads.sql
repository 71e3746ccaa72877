-- Every load that an ingest run at each five-minute mark makes.
WITH seen AS (
    SELECT upload_id,
           time_bucket(INTERVAL 5 MINUTE, landed_at - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTE AS mark
    FROM stage_files
    QUALIFY row_number() OVER (
        PARTITION BY country, file_name, mark ORDER BY landed_at DESC, upload_id DESC) = 1
)
SELECT country, file_name, last_modified AS s3_last_modified, mark AS load_timestamp, raw_data,
       registration_number
FROM seen JOIN @parts/upload_records USING (upload_id)
WHERE is_first AND last_modified >= mark - INTERVAL 7 DAY
QUALIFY last_modified IS DISTINCT FROM
    lag(last_modified) OVER (PARTITION BY country, file_name ORDER BY mark)
