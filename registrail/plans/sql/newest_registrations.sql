SELECT country,
       (row_number() OVER (PARTITION BY country
                           ORDER BY registration_date DESC, registration_number, name, status))::INT AS place,
       registration_number, name, status, registration_date
FROM businesses
WHERE registration_date <= DATE '2024-03-01'
QUALIFY place <= 50
