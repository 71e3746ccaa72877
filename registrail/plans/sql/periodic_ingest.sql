SELECT *, count(*) OVER file AS loads
FROM @parts/periodic_loads
WINDOW file AS (PARTITION BY country, file_name)
QUALIFY load_timestamp = max(load_timestamp) OVER file
