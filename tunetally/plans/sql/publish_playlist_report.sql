SELECT * EXCLUDE (playlist_id) FROM (${reports/playlist_report})
