WITH sides AS (
    SELECT country, registration_number, 'curated' AS side, to_json(b) AS image FROM businesses b
    UNION ALL
    SELECT country, registration_number, 'analysis', to_json(a) FROM analysis_businesses a
), one_sided AS (
    SELECT DISTINCT country, registration_number, place, column_name
    FROM (
        SELECT *, unnest(json_keys(image)) AS column_name, generate_subscripts(json_keys(image), 1) AS place
        FROM sides
    )
    GROUP BY country, registration_number, place, column_name, (image ->> column_name)
    HAVING count(DISTINCT side) = 1
), counted AS (
    SELECT country, registration_number, count(*) FILTER (side = 'curated') AS curated_rows,
           count(*) FILTER (side = 'analysis') AS analysis_rows
    FROM sides GROUP BY ALL
), listed AS (
    SELECT country, registration_number, string_agg(column_name, ',' ORDER BY place) AS differing
    FROM one_sided GROUP BY ALL
)
SELECT country, registration_number,
       CASE WHEN analysis_rows = 0 THEN 'missing' WHEN curated_rows = 0 THEN 'extra'
            WHEN differing IS NOT NULL THEN 'stale'
            WHEN curated_rows <> analysis_rows THEN 'row_count' END AS drift,
       curated_rows, analysis_rows, if(drift = 'stale', differing, NULL) AS differing_columns
FROM counted LEFT JOIN listed USING (country, registration_number)
WHERE drift IS NOT NULL
