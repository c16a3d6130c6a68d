WITH history AS (
    SELECT customer_id, invoice_date, sum(coalesce(total, 0)) OVER w AS spend, row_number() OVER w AS nth
    FROM (${dated_purchases})
    WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)
)
SELECT customer_id,
       min(invoice_date) AS first_purchase_at,
       min(invoice_date) FILTER (spend >= 20) AS medium_at,
       min(invoice_date) FILTER (spend >= 40) AS high_at,
       min(nth) FILTER (spend >= 40) AS invoices_to_high
FROM history
GROUP BY customer_id
