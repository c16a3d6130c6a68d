SELECT nullif(track_name, '') AS track_name, nullif(artist_name, '') AS artist_name,
       sum(revenue)::DOUBLE AS total_revenue
FROM (${priced_lines}) JOIN tracks USING (track_id) JOIN albums USING (album_id) JOIN artists USING (artist_id)
GROUP BY track_id, 1, 2
ORDER BY sum(revenue) DESC NULLS LAST, track_id
LIMIT 10
