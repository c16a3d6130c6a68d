SELECT album_id, count(*) AS track_count FROM tracks GROUP BY album_id
