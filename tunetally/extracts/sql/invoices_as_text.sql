SELECT invoice_id::VARCHAR AS invoice_id, customer_id::VARCHAR AS customer_id, total::VARCHAR AS total FROM invoices
