SELECT country, lookback_days,
       count(DISTINCT upload_id) AS uploads,
       count(DISTINCT upload_id) FILTER (last_modified < landed_at - to_days(lookback_days))
           AS missed_uploads,
       (uploads - missed_uploads) / uploads AS covered_share
FROM (SELECT *, unnest([1, 3, 7, 14, 30, 60]) AS lookback_days FROM stage_files)
GROUP BY country, lookback_days
