SELECT track_id, size_bytes, duration_ms, size_bytes / nullif(duration_ms, 0) * 8 AS kbit_per_second FROM tracks
