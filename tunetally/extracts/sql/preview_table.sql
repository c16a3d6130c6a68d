SELECT * FROM invoices ORDER BY invoice_id LIMIT 5
