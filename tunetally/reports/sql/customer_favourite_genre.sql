SELECT customer_id, genre_id, genre_name,
       count(*) AS line_count,
       (sum(count(*)) OVER (PARTITION BY customer_id))::BIGINT AS all_line_count,
       count(*) OVER (PARTITION BY customer_id) AS genre_count
FROM (${distinct_lines})
JOIN (${distinct_invoices}) USING (invoice_id)
JOIN tracks USING (track_id)
JOIN genres USING (genre_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, genre_id, genre_name
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, genre_id) = 1
