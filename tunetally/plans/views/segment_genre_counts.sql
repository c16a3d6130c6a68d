WITH invoice_segments AS (
    SELECT invoice_id, segment, count(*) AS copies
    FROM invoices JOIN (SELECT /*+ REBALANCE */ customer_id, segment FROM customer_segments) USING (customer_id)
    GROUP BY ALL
), segment_tracks AS (
    SELECT segment, track_id, sum(copies) AS line_count
    FROM invoice_lines JOIN (SELECT /*+ REBALANCE */ * FROM invoice_segments) USING (invoice_id)
    GROUP BY ALL
), by_genre_id AS (
    SELECT segment, genre_id, sum(line_count) AS line_count
    FROM segment_tracks JOIN tracks USING (track_id)
    GROUP BY ALL
)
SELECT segment, nullif(genre_name, '') AS genre_name, sum(line_count) AS genre_count
FROM by_genre_id JOIN genres USING (genre_id)
GROUP BY ALL
