WITH gaps AS (
    SELECT invoice_id AS below, lead(invoice_id) OVER (ORDER BY invoice_id) AS above
    FROM (SELECT DISTINCT invoice_id FROM invoices)
    QUALIFY above::HUGEINT - below > 1
)
SELECT below + 1 AS first_missing, above - 1 AS last_missing, count(DISTINCT invoice_line_id) AS orphan_lines
FROM gaps LEFT JOIN invoice_lines ON invoice_id > below AND invoice_id < above
GROUP BY below, above
