SELECT DISTINCT invoice_id, track_id FROM invoice_lines
WHERE quantity > 0 AND invoice_id IS NOT NULL AND track_id IS NOT NULL
