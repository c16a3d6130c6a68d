SELECT DISTINCT genre_id, customer_id
FROM invoice_lines JOIN invoices USING (invoice_id) JOIN tracks USING (track_id) JOIN genres USING (genre_id)
WHERE quantity > 0 AND customer_id IS NOT NULL
