SELECT DISTINCT * FROM store_customers
