SELECT 'store_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM store_customers) ${as_cells}
UNION ALL SELECT 'invoices', * FROM (SELECT COLUMNS(*)::VARCHAR FROM invoices) ${as_cells}
UNION ALL SELECT 'invoice_lines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM invoice_lines) ${as_cells}
UNION ALL SELECT 'tracks', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tracks) ${as_cells}
UNION ALL SELECT 'albums', * FROM (SELECT COLUMNS(*)::VARCHAR FROM albums) ${as_cells}
UNION ALL SELECT 'artists', * FROM (SELECT COLUMNS(*)::VARCHAR FROM artists) ${as_cells}
UNION ALL SELECT 'genres', * FROM (SELECT COLUMNS(*)::VARCHAR FROM genres) ${as_cells}
UNION ALL SELECT 'media_types', * FROM (SELECT COLUMNS(*)::VARCHAR FROM media_types) ${as_cells}
UNION ALL SELECT 'playlists', * FROM (SELECT COLUMNS(*)::VARCHAR FROM playlists) ${as_cells}
UNION ALL SELECT 'playlist_tracks', * FROM (SELECT COLUMNS(*)::VARCHAR FROM playlist_tracks) ${as_cells}
UNION ALL SELECT 'employees', * FROM (SELECT COLUMNS(*)::VARCHAR FROM employees) ${as_cells}
