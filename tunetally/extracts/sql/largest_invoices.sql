SELECT * FROM invoices ORDER BY total DESC NULLS LAST, invoice_id LIMIT 10
