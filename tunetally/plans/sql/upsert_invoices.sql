WITH newest AS (${newest_records})
SELECT * EXCLUDE (record_id) FROM newest
UNION ALL
SELECT DISTINCT * FROM invoices ANTI JOIN newest USING (invoice_id)
