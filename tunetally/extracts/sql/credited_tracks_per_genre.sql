SELECT genre_id, count(composer) AS credited_count FROM tracks GROUP BY genre_id
