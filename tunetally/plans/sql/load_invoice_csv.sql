SELECT record_id, ${invoice_columns},
       (f[2] IS NOT NULL AND customer_id IS NULL)::INTEGER
           + (f[3] IS NOT NULL AND invoice_date IS NULL)::INTEGER
           + (f[9] IS NOT NULL AND total IS NULL)::INTEGER AS unreadable_count
FROM (${parsed_records})
WHERE invoice_id IS NOT NULL
