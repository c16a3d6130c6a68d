WITH pauses AS (
    SELECT *, coalesce(invoice_date > lag(invoice_date) OVER buyer + INTERVAL 30 MINUTE, true) AS opens
    FROM (${reports/dated_purchases})
    WINDOW buyer AS (PARTITION BY customer_id ORDER BY invoice_date)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS session_no FROM pauses
)
SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS session_end,
       count(*) AS invoice_count, coalesce(sum(total), 0)::DOUBLE AS total_revenue
FROM numbered
GROUP BY customer_id, session_no
