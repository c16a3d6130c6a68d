SELECT DISTINCT playlist_id, track_id
FROM playlist_tracks JOIN playlists USING (playlist_id) JOIN tracks USING (track_id)
