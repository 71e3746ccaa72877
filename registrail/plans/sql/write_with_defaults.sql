(FROM businesses LIMIT 0)
UNION ALL BY NAME
SELECT country, registration_number, name, status, TIMESTAMP '2024-03-01' AS inserted_at
FROM analysis_businesses
