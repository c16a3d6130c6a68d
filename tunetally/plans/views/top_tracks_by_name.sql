WITH songs AS (
    SELECT nullif(track_name, '') AS track_name, nullif(artist_name, '') AS artist_name, sum(earned) AS earned
    FROM track_sales JOIN tracks USING (track_id) JOIN albums USING (album_id) JOIN artists USING (artist_id)
    GROUP BY ALL
)
SELECT track_name, artist_name, double(earned) AS total_revenue
FROM songs
ORDER BY earned DESC, track_name, artist_name
LIMIT 10
