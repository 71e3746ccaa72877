SELECT *, 'unchanged' AS outcome FROM analysis_businesses
UNION ALL BY NAME
SELECT * EXCLUDE (copies), 'inserted' AS outcome
FROM @latest_per_key ANTI JOIN analysis_businesses USING (country, registration_number)
