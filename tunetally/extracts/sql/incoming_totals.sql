SELECT record_id, try_cast(split_part(record_text, ',', -1) AS DECIMAL(18, 2))::DOUBLE AS total FROM invoice_csv_records
