SELECT genre_id, avg(duration_ms) AS mean_duration_ms FROM tracks GROUP BY genre_id
