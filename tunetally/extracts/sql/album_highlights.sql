SELECT album_id, track_id, count(*) AS line_count
FROM invoice_lines JOIN tracks USING (track_id)
WHERE album_id IS NOT NULL
GROUP BY album_id, track_id
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY album_id)
