-- The lines of every distinct upload. A text that is one JSON value counts as one line.
SELECT * EXCLUDE (line),
       regexp_replace(line, '\r$', '') AS line_text,
       CASE WHEN json_valid(line) THEN 'record'
            WHEN trim(line, E' \t\r') = '' THEN 'blank'
            ELSE 'malformed' END AS line_kind
FROM (
    SELECT * EXCLUDE (file_text, lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (
        SELECT DISTINCT *, if(json_valid(file_text), [file_text], string_split(file_text, E'\n')) AS lines
        FROM stage_files
    )
)
