SELECT country, file_name, last_modified, last_modified + INTERVAL 7 DAY AS load_by FROM @stage_list
