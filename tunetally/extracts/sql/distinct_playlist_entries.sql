SELECT DISTINCT playlist_id, track_id FROM playlist_tracks
