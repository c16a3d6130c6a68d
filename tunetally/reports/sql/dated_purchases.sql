SELECT DISTINCT * FROM invoices WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
