SELECT invoice_id, record_id, total AS booked_total
FROM (${incoming_invoice_ids}) JOIN (${reports/distinct_invoices}) USING (invoice_id)
