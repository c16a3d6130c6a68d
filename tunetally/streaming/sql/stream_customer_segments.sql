SELECT customer_id, sum(total)::DOUBLE AS total_revenue, count(*) AS purchase_count,
       ${reports/segment_of_total} AS segment, max(invoice_date) AS last_purchase_at
FROM invoices
WHERE customer_id IS NOT NULL
GROUP BY customer_id
