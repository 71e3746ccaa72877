WITH RECURSIVE links AS MATERIALIZED (
    SELECT country, registration_number, next_number
    FROM (
        SELECT *, lead(registration_number) OVER (
                      PARTITION BY country, file_name ORDER BY landed_at, upload_id) AS next_number
        FROM @parts/upload_records
        WHERE is_first AND registration_number IS NOT NULL
    )
    QUALIFY next_number IS NOT NULL AND row_number() OVER (
        PARTITION BY country, registration_number ORDER BY landed_at DESC, upload_id DESC) = 1
), walk AS (
    SELECT *, next_number AS current_number, 1 AS hops FROM links
    UNION ALL
    SELECT w.country, w.registration_number, w.next_number, l.next_number, hops + 1
    FROM walk w JOIN links l ON l.country = w.country AND l.registration_number = w.current_number
)
FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY country, registration_number)
