WITH sizes AS (
    SELECT album_id, count(*) AS track_count FROM albums JOIN tracks USING (album_id) GROUP BY 1 HAVING count(*) >= 2
), holdings AS (
    SELECT album_id, invoice_id, count(*) AS held FROM (${basket_items}) JOIN tracks USING (track_id) GROUP BY 1, 2
)
SELECT album_id, track_count,
       count(invoice_id) AS invoice_count,
       count(*) FILTER (held = track_count) AS whole_count,
       whole_count / nullif(invoice_count, 0) AS whole_share
FROM sizes LEFT JOIN holdings USING (album_id)
GROUP BY album_id, track_count
