SELECT country, file_name, count(*) FILTER (line_kind = 'record') AS record_count,
       count(*) FILTER (line_kind = 'malformed') AS malformed_count,
       CASE WHEN record_count > 0 AND malformed_count > 0 THEN 'partly_loaded'
            WHEN record_count > 0 THEN 'loaded'
            WHEN malformed_count > 0 THEN 'failed'
            ELSE 'empty' END AS load_state
FROM @parts/staged_lines
GROUP BY country, file_name
