SELECT nullif(first_name, '') || ' ' || nullif(last_name, '') AS customer_name, double(spend) AS total_revenue
FROM (SELECT /*+ REBALANCE */ customer_id, spend FROM customer_spend) JOIN store_customers USING (customer_id)
ORDER BY spend DESC, customer_id
LIMIT 10
