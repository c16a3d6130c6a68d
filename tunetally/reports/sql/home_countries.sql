SELECT DISTINCT customer_id, coalesce(nullif(country, ''), 'Unknown') AS country FROM store_customers
