SELECT ${invoice_columns}, record_id
FROM (${parsed_records})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC, record_id DESC) = 1
