SELECT playlist_id,
       nullif(playlist_name, '') AS playlist_name,
       nullif(track_name, '') AS track_name,
       nullif(composer, '') AS composer,
       coalesce(track_revenue, 0) AS track_revenue
FROM (${playlist_entries})
JOIN playlists USING (playlist_id)
JOIN tracks USING (track_id)
LEFT JOIN (${track_revenue}) USING (track_id)
ORDER BY 2 NULLS FIRST, 3 NULLS FIRST, playlist_id, track_id
