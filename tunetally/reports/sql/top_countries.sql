SELECT coalesce(nullif(country, ''), 'Unknown') AS country, count(*) AS customer_count
FROM store_customers
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
