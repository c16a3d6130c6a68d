SELECT track_id, nullif(COLUMNS(['track_name', 'composer']), ''), nullif(album_title, '') AS album_title,
       nullif(artist_name, '') AS artist_name, nullif(genre_name, '') AS genre_name,
       nullif(media_type_name, '') AS media_type_name, unit_price
FROM tracks
LEFT JOIN albums USING (album_id)
LEFT JOIN artists USING (artist_id)
LEFT JOIN genres USING (genre_id)
LEFT JOIN media_types USING (media_type_id)
