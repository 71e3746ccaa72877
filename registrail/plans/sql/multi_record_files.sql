SELECT country, file_name, count(*) AS record_count,
       count(DISTINCT registration_number) AS business_count,
       max(registration_number) FILTER (is_first) AS kept_number
FROM @parts/staged_records
GROUP BY country, file_name
HAVING record_count > 1
