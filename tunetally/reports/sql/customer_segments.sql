SELECT customer_id, sum(total)::DOUBLE AS total_revenue, count(*) AS purchase_count, ${segment_of_total} AS segment
FROM invoices
GROUP BY customer_id
