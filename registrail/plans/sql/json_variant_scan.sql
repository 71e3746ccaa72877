SELECT country, file_name, line_number,
       CASE raw_data[1] WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
                        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
                        ELSE 'number' END AS value_kind,
       raw_data
FROM @parts/staged_records
