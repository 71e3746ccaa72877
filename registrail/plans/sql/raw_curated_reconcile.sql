WITH docs AS (FROM raw_documents), supplied AS (
    SELECT country, registration_number, count(*) AS n, count(DISTINCT file_name) AS files,
           first(file_name ORDER BY load_timestamp DESC, file_name DESC) AS newest_file,
           list_sort(list(DISTINCT to_json(tracked)::VARCHAR)) AS versions
    FROM @parts/loadable_documents GROUP BY country, registration_number
), held AS (
    SELECT country, registration_number, count(*) AS n,
           list_sort(list(DISTINCT to_json(tracked)::VARCHAR)) AS versions
    FROM @parts/stored_businesses GROUP BY country, registration_number
)
SELECT country, registration_number, coalesce(s.n, 0) AS raw_rows, coalesce(h.n, 0) AS curated_rows,
       coalesce(files, 0) AS source_files, newest_file,
       CASE WHEN h.n IS NULL THEN 'only_raw' WHEN s.n IS NULL THEN 'only_curated'
            WHEN s.versions = h.versions THEN 'equal' ELSE 'different' END AS sync_state
FROM supplied s FULL JOIN held h USING (country, registration_number)
