WITH links (child_table, child_column, ids, parent_ids) AS (
    SELECT 'invoices', 'customer_id', list(customer_id), (SELECT list(customer_id) FROM store_customers) FROM invoices
    UNION ALL
    SELECT 'invoice_lines', 'invoice_id', list(invoice_id), (SELECT list(invoice_id) FROM invoices) FROM invoice_lines
    UNION ALL
    SELECT 'invoice_lines', 'track_id', list(track_id), (SELECT list(track_id) FROM tracks) FROM invoice_lines
    UNION ALL
    SELECT 'tracks', 'album_id', list(album_id), (SELECT list(album_id) FROM albums) FROM tracks
    UNION ALL
    SELECT 'tracks', 'genre_id', list(genre_id), (SELECT list(genre_id) FROM genres) FROM tracks
    UNION ALL
    SELECT 'tracks', 'media_type_id', list(media_type_id), (SELECT list(media_type_id) FROM media_types) FROM tracks
    UNION ALL
    SELECT 'albums', 'artist_id', list(artist_id), (SELECT list(artist_id) FROM artists) FROM albums
    UNION ALL
    SELECT 'playlist_tracks', 'playlist_id', list(playlist_id), (SELECT list(playlist_id) FROM playlists)
    FROM playlist_tracks
    UNION ALL
    SELECT 'playlist_tracks', 'track_id', list(track_id), (SELECT list(track_id) FROM tracks) FROM playlist_tracks
    UNION ALL
    SELECT 'store_customers', 'support_rep_id', list(support_rep_id), (SELECT list(employee_id) FROM employees)
    FROM store_customers
    UNION ALL
    SELECT 'employees', 'reports_to', list(reports_to), (SELECT list(employee_id) FROM employees) FROM employees
), orphans AS (
    SELECT *
    FROM (SELECT child_table, child_column, unnest(ids) AS id FROM links)
    ANTI JOIN (SELECT child_table, child_column, unnest(parent_ids) AS id FROM links)
        USING (child_table, child_column, id)
), sizes AS (
    SELECT child_table, child_column,
           coalesce(len(ids), 0) AS child_rows, coalesce(len(ids) - list_count(ids), 0) AS null_rows
    FROM links
)
SELECT child_table, child_column, child_rows, null_rows, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_ids
FROM sizes LEFT JOIN orphans USING (child_table, child_column)
GROUP BY ALL
