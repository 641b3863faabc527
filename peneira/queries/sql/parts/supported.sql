regexp_matches(lower(file_path), '\.(csv|xlsx|xlsm|xls|xlsb)\z')
