SELECT invoice_line_id, invoice_id, invoice_date::DATE AS sale_date, customer_id, country AS customer_country,
       billing_country, track_id, track_name, artist_name, genre_name, quantity, revenue::DOUBLE AS revenue
FROM (${reports/distinct_lines})
LEFT JOIN (${reports/distinct_invoices}) USING (invoice_id)
LEFT JOIN (SELECT DISTINCT customer_id, country FROM store_customers) USING (customer_id)
LEFT JOIN tracks USING (track_id)
LEFT JOIN albums USING (album_id)
LEFT JOIN artists USING (artist_id)
LEFT JOIN genres USING (genre_id)
