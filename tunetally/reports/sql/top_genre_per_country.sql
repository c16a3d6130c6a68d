SELECT billing_country, genre_id, genre_name,
       count(*) AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY billing_country) AS line_share
FROM (${distinct_lines})
JOIN (${distinct_invoices}) USING (invoice_id)
JOIN tracks USING (track_id)
JOIN genres USING (genre_id)
GROUP BY billing_country, genre_id, genre_name
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY billing_country)
