SELECT country, city, count(*) AS customer_count FROM store_customers GROUP BY country, city
