SELECT lower(sql_text)
           .regexp_replace('''[^'']*''', '?', 'g')
           .regexp_replace('\b[0-9]+\b', '?', 'g')
           .regexp_replace('\b[a-z]{2}_data\b', 'cc_data', 'g')
           .replace(';', '')
           .regexp_replace('[ \t\r\n]+', ' ', 'g')
           .trim(' ') AS shape,
       count(*) AS attempts, count(*) FILTER (NOT ok) AS failures,
       count(DISTINCT session_id) AS sessions, avg(elapsed_ms) AS mean_elapsed_ms
FROM (SELECT DISTINCT * FROM query_log WHERE sql_text IS NOT NULL)
GROUP BY shape
