-- The analysis table with each business in `images` copied over all its rows.
SELECT s.*, if(t.country IS NULL, 'inserted', 'updated') AS outcome
FROM images s LEFT JOIN analysis_businesses t USING (country, registration_number)
UNION ALL BY NAME
SELECT *, 'unchanged' AS outcome
FROM analysis_businesses ANTI JOIN images USING (country, registration_number)
