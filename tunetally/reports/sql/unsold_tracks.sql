SELECT track_id, track_name, genre_name, count(playlist_id) AS playlist_count
FROM tracks
ANTI JOIN invoice_lines USING (track_id)
LEFT JOIN genres USING (genre_id)
LEFT JOIN (${playlist_entries}) USING (track_id)
GROUP BY 1, 2, 3
