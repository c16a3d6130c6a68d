SELECT track_id AS sku, track_name AS title, unit_price AS price FROM tracks
