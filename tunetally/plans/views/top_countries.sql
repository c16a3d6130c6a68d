SELECT coalesce(nullif(country, ''), 'Unknown') AS country, count(*) AS customer_count
FROM store_customers
GROUP BY ALL
ORDER BY customer_count DESC, country
LIMIT 10
