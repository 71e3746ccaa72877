SELECT DISTINCT session_id, turn, attempt,
       nullif(regexp_extract(trim(replace(replace(reply, '```sql', ''), '```', ''), E' \t\r\n'),
                             '(?is)select.[^;]*;?'), '') AS sql_text
FROM model_replies
