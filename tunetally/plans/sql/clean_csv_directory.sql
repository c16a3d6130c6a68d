WITH sizes (table_name, rows_read, rows_written) AS (
    SELECT 'store_customers', count(*), count(DISTINCT t) FROM store_customers t
    UNION ALL SELECT 'invoices', count(*), count(DISTINCT t) FROM invoices t
    UNION ALL SELECT 'invoice_lines', count(*), count(DISTINCT t) FROM invoice_lines t
    UNION ALL SELECT 'tracks', count(*), count(DISTINCT t) FROM tracks t
    UNION ALL SELECT 'albums', count(*), count(DISTINCT t) FROM albums t
    UNION ALL SELECT 'artists', count(*), count(DISTINCT t) FROM artists t
    UNION ALL SELECT 'genres', count(*), count(DISTINCT t) FROM genres t
    UNION ALL SELECT 'media_types', count(*), count(DISTINCT t) FROM media_types t
    UNION ALL SELECT 'playlists', count(*), count(DISTINCT t) FROM playlists t
    UNION ALL SELECT 'playlist_tracks', count(*), count(DISTINCT t) FROM playlist_tracks t
    UNION ALL SELECT 'employees', count(*), count(DISTINCT t) FROM employees t
), people AS (
    SELECT 'store_customers' AS table_name, [company, email, country] AS fillable, first_name, last_name
    FROM (SELECT DISTINCT * FROM store_customers)
    UNION ALL
    SELECT 'employees', [email, country], first_name, last_name FROM employees
), changes AS (
    SELECT table_name,
           sum(len([v FOR v IN fillable IF coalesce(v, '') = ''])) AS filled,
           count(*) FILTER (first_name <> old_first) + count(*) FILTER (last_name <> old_last) AS recased
    FROM (SELECT table_name, fillable, first_name AS old_first, last_name AS old_last, ${extracts/title_case_names}
          FROM people)
    GROUP BY table_name
)
SELECT sizes.*, coalesce(filled, 0)::BIGINT AS values_filled, coalesce(recased, 0) AS names_changed
FROM sizes LEFT JOIN changes USING (table_name)
