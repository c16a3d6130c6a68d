SELECT * FROM artists ORDER BY artist_name NULLS FIRST, artist_id
