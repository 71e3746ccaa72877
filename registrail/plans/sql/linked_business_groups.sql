WITH RECURSIVE nodes AS (
    SELECT *, row_number() OVER (ORDER BY country, registration_number) AS node
    FROM (SELECT DISTINCT country, registration_number FROM businesses)
), contacts AS (
    SELECT node, lower(trim(email, E' \t\r\n')) AS contact
    FROM businesses NATURAL JOIN nodes WHERE contains(email, '@')
    UNION
    SELECT node, regexp_replace(phone_number, '[^0-9]', '', 'g') AS contact
    FROM businesses NATURAL JOIN nodes WHERE length(contact) >= 7
), spokes AS (
    SELECT node, min(node) OVER (PARTITION BY contact) AS other FROM contacts
), links AS MATERIALIZED (
    FROM spokes UNION SELECT other, node FROM spokes
), reached AS (
    SELECT node AS origin, node FROM nodes WHERE node NOT IN (SELECT node FROM spokes WHERE other < node)
    UNION
    SELECT origin, other FROM reached JOIN links USING (node) WHERE other > origin
)
SELECT n.country, n.registration_number, g.country AS group_country,
       g.registration_number AS group_number, count(*) OVER (PARTITION BY g.node) AS group_size
FROM (SELECT node, min(origin) AS origin FROM reached GROUP BY node) r
JOIN nodes n ON n.node = r.node
JOIN nodes g ON g.node = r.origin
