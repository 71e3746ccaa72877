FROM @copy_into_raw ANTI JOIN raw_documents USING (country, file_name)
