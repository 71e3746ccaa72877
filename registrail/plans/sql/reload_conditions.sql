SELECT country, file_name, s3_last_modified <> last_modified AS other_time, in_lookback,
       other_time AND in_lookback AS is_due
FROM raw_documents JOIN @stage_list USING (country, file_name)
