SELECT country, city, customer_id, first_name, last_name
FROM store_customers
ORDER BY country NULLS FIRST, city NULLS FIRST, customer_id
