SELECT customer_id, coalesce(nullif(email, ''), 'Unknown') AS email, coalesce(nullif(country, ''), 'Unknown') AS country
FROM store_customers
