WITH RECURSIVE bought AS (${genre_buyers}),
buyers AS (SELECT count(DISTINCT customer_id) AS everyone FROM bought),
holdings AS (
    SELECT customer_id, genre_id::VARCHAR AS genre_ids, genre_id AS last_id, 1 AS set_size FROM bought
    UNION ALL
    SELECT customer_id, h.genre_ids || ',' || genre_id, genre_id, set_size + 1
    FROM holdings h JOIN bought USING (customer_id)
    WHERE genre_id > last_id
    QUALIFY 20 * count(*) OVER (PARTITION BY h.genre_ids, genre_id) >= (SELECT everyone FROM buyers)
)
SELECT genre_ids, set_size, count(*) AS buyer_count, count(*) / (SELECT everyone FROM buyers) AS buyer_share
FROM holdings
WHERE set_size >= 2
GROUP BY genre_ids, set_size
