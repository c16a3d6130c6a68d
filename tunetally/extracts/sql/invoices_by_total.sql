SELECT invoice_id, total FROM invoices ORDER BY total DESC NULLS LAST, invoice_id
