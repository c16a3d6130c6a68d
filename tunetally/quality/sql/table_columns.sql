SELECT table_name, column_name, ordinal_position::INTEGER AS column_no
FROM information_schema.columns
WHERE table_name IN ('store_customers', 'invoices', 'invoice_lines', 'tracks', 'albums', 'artists', 'genres',
                     'media_types', 'playlists', 'playlist_tracks', 'employees')
