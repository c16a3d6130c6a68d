SELECT nullif(first_name, '') || ' ' || nullif(last_name, '') AS customer_name, spend::DOUBLE AS total_revenue
FROM store_customers JOIN (SELECT customer_id, sum(total) AS spend FROM invoices GROUP BY 1) USING (customer_id)
ORDER BY spend DESC NULLS LAST, customer_id
LIMIT 10
