SELECT customer_id, ${reports/stand_in_age} AS age FROM store_customers
