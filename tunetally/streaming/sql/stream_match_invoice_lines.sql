SELECT invoice_line_id, invoice_id, customer_id, invoice_date, billing_country, track_id, revenue::DOUBLE AS revenue
FROM (${reports/distinct_lines}) JOIN (${reports/distinct_invoices}) USING (invoice_id)
