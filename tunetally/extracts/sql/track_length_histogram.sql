SELECT floor(duration_ms / 60000)::BIGINT AS minutes, count(*) AS track_count FROM tracks GROUP BY 1
