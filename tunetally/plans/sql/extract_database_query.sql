SELECT DISTINCT invoice_id, customer_id, invoice_date, total, email, country, support_rep_id
FROM invoices LEFT JOIN (SELECT DISTINCT * FROM store_customers) USING (customer_id)
