WITH items AS (SELECT *, count(*) OVER (PARTITION BY track_id) AS support FROM (${basket_items}))
SELECT a.track_id, b.track_id AS other_track_id,
       count(*) AS basket_count,
       count(*) * (SELECT count(DISTINCT invoice_id) FROM items) / (a.support * b.support) AS lift
FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.track_id < b.track_id
GROUP BY a.track_id, b.track_id, a.support, b.support
HAVING count(*) >= 5
