SELECT invoice_id,
       CASE WHEN count(i.invoice_id) = 0 THEN 'no_invoice'
            WHEN count(invoice_line_id) = 0 THEN 'no_lines'
            WHEN total IS NULL OR count(revenue) < count(*) THEN 'unknown_amount'
            WHEN total <> sum(revenue) THEN 'mismatch' END AS problem,
       count(invoice_line_id) AS line_count,
       total::DOUBLE AS invoice_total,
       sum(revenue)::DOUBLE AS lines_total,
       (total - sum(revenue))::DOUBLE AS difference
FROM (${reports/distinct_invoices}) i FULL JOIN (${reports/distinct_lines}) USING (invoice_id)
WHERE invoice_id IS NOT NULL
GROUP BY 1, total
HAVING problem IS NOT NULL
