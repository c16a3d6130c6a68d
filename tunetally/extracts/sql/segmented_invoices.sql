SELECT invoice_id, customer_id, total, segment FROM invoices JOIN (${reports/customer_segments}) USING (customer_id)
