SELECT coalesce(nullif(country, ''), 'Unknown') AS country, count(DISTINCT customer_id) AS customer_count
FROM store_customers ANTI JOIN invoices USING (customer_id)
GROUP BY 1
