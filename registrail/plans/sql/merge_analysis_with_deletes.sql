SELECT DISTINCT * FROM @merge_analysis WHERE outcome <> 'unchanged'
UNION ALL BY NAME
SELECT *, 'unchanged' AS outcome
FROM analysis_businesses ANTI JOIN business_changes USING (country, registration_number)
