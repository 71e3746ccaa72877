WITH docs AS (FROM raw_changes WHERE change_action = 'INSERT'),
     start_rows AS (FROM @parts/stored_businesses)
FROM @parts/commit_by_commit
