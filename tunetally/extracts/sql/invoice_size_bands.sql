SELECT invoice_id, total, CASE WHEN total < 20 THEN 'Low' WHEN total < 40 THEN 'Medium' ELSE 'High' END AS band
FROM invoices
