-- The lines that a load skips, without the reason.
SELECT country, file_name, line_number, line_text
FROM @parts/staged_lines
WHERE line_kind = 'malformed'
