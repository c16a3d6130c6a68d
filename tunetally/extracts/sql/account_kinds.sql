SELECT customer_id, CASE WHEN company <> '' THEN 'business' ELSE 'private' END AS account_kind FROM store_customers
