SELECT record_id, file_name, reason, record_text
FROM (${parsed_records})
WHERE reason IS NOT NULL AND record_text IS DISTINCT FROM regexp_replace('${invoice_columns}', '\s', '', 'g')
