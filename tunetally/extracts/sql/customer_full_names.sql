SELECT customer_id, nullif(first_name, '') || ' ' || nullif(last_name, '') AS customer_name FROM store_customers
