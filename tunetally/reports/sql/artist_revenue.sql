SELECT artist_id, artist_name,
       count(DISTINCT albums.album_id) AS album_count,
       count(DISTINCT tracks.track_id) AS track_count,
       count(DISTINCT sold.track_id) AS sold_track_count,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
       rank() OVER (ORDER BY coalesce(sum(revenue), 0) DESC) AS revenue_rank
FROM artists
LEFT JOIN albums USING (artist_id)
LEFT JOIN tracks USING (album_id)
LEFT JOIN (${distinct_lines}) sold USING (track_id)
GROUP BY artist_id, artist_name
