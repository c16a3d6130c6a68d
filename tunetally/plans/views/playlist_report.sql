WITH track_details AS (
    SELECT /*+ REBALANCE */
           track_id, nullif(track_name, '') AS track_name, nullif(composer, '') AS composer,
           double(coalesce(earned, 0)) AS track_revenue
    FROM tracks LEFT JOIN track_sales USING (track_id)
), playlist_names AS (
    SELECT playlist_id, nullif(playlist_name, '') AS playlist_name FROM playlists
)
SELECT playlist_id, playlist_name, track_name, composer, track_revenue
FROM (SELECT DISTINCT playlist_id, track_id FROM playlist_tracks)
JOIN playlist_names USING (playlist_id)
JOIN track_details USING (track_id)
ORDER BY playlist_name, track_name, playlist_id, track_id
