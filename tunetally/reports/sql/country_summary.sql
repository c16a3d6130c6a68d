SELECT coalesce(nullif(country, ''), 'Unknown') AS country,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(total), 0)::DOUBLE AS total_revenue
FROM store_customers JOIN invoices USING (customer_id)
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
