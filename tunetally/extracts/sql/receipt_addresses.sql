SELECT invoice_id, customer_id, email FROM invoices JOIN (SELECT DISTINCT * FROM store_customers) USING (customer_id)
