SELECT customer_id, ${title_case_names} FROM store_customers
