SELECT (3 - bit_count(grouping(country, business_type_slug, status)))::INT AS depth,
       country, business_type_slug, status, count(*) AS row_count,
       count(DISTINCT business) AS businesses, count(*) FILTER (verified) / count(*) AS verified_share
FROM (
    SELECT * REPLACE (nullif(lower(trim(status, E' \t\r\n')), '') AS status),
           (country, registration_number) AS business
    FROM businesses
)
GROUP BY ROLLUP (country, business_type_slug, status)
HAVING count(*) > 0
