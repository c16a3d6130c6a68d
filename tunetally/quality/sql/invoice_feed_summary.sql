SELECT file_name,
       count(*) FILTER (reason IS NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices)) AS new_records,
       count(*) FILTER (reason IS NULL AND invoice_id IN (SELECT invoice_id FROM invoices)) AS booked_records,
       count(*) FILTER (record_id IN (SELECT record_id FROM (${plans/quarantine_invoice_csv}))) AS rejected_records
FROM (${plans/parsed_records})
GROUP BY file_name
