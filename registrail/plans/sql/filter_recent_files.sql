SELECT country, file_name, last_modified FROM @stage_list WHERE in_lookback
