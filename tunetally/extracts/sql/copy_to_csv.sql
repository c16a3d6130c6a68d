SELECT * REPLACE (nullif(track_name, '') AS track_name, nullif(composer, '') AS composer) FROM tracks
