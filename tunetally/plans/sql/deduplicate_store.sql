SELECT table_name, rows_written AS row_count FROM (${clean_csv_directory})
