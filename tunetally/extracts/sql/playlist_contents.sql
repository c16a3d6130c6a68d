SELECT DISTINCT playlist_id, playlist_name, track_id, track_name
FROM playlists JOIN playlist_tracks USING (playlist_id) JOIN tracks USING (track_id)
