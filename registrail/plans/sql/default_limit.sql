SELECT country || '_DATA' AS table_name,
       row_number() OVER (
           PARTITION BY country ORDER BY registration_date, registration_number) - 1 AS position,
       to_json([registration_number, registration_date::VARCHAR])::VARCHAR AS cells
FROM businesses
WHERE registration_date > '2020-01-01'
QUALIFY position < 50
