WITH asked AS (
    SELECT DISTINCT *, upper(trim(country_input, E' \t\r\n')) AS country,
           lower(question).replace('?', '').regexp_replace('[ \t\r\n]+', ' ', 'g').trim(' ') AS wording
    FROM questions
), answers AS (
    SELECT DISTINCT *,
           lower(question).replace('?', '').regexp_replace('[ \t\r\n]+', ' ', 'g').trim(' ') AS wording
    FROM query_log WHERE ok AND sql_text IS NOT NULL AND wording <> ''
)
SELECT q.session_id, q.turn, count(a.ok) AS candidates,
       arg_max(a.sql_text, (a.logged_at, a.session_id, a.turn, a.attempt)) AS sql_text,
       max(a.logged_at) AS answered_at
FROM asked q
LEFT JOIN answers a ON a.wording = q.wording AND a.country = q.country AND a.logged_at < q.asked_at
GROUP BY q.session_id, q.turn
