SELECT * EXCLUDE (old) FROM @parts/merged_raw
