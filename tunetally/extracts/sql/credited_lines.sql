SELECT invoice_line_id, track_name, album_title, artist_name
FROM invoice_lines JOIN tracks USING (track_id) JOIN albums USING (album_id) JOIN artists USING (artist_id)
