SELECT country, file_name, count(*) AS deliveries, (sum(count(*)) OVER ())::BIGINT AS total_deliveries
FROM stage_files
GROUP BY country, file_name
QUALIFY deliveries * 100 >= total_deliveries
