SELECT registration_number, country, file_name, line_number, last_modified FROM @parts/staged_records
