SELECT country, registration_number, current_number, count(*) AS stale_rows,
       (country, current_number) IN (SELECT (country, registration_number) FROM businesses)
           AS counted_twice
FROM @resolve_key_changes JOIN businesses USING (country, registration_number)
GROUP BY country, registration_number, current_number
