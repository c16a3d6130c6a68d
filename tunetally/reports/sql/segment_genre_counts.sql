SELECT segment, nullif(genre_name, '') AS genre_name, count(*) AS genre_count
FROM invoices
JOIN (${customer_segments}) USING (customer_id)
JOIN invoice_lines USING (invoice_id)
JOIN tracks USING (track_id)
JOIN genres USING (genre_id)
GROUP BY 1, 2
