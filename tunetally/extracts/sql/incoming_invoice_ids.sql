SELECT record_id, try_cast(trunc(try_cast(split_part(record_text, ',', 1) AS DECIMAL(38, 10))) AS BIGINT) AS invoice_id
FROM invoice_csv_records
