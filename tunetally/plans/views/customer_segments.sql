SELECT customer_id, double(spend) AS total_revenue, purchases AS purchase_count,
       CASE WHEN spend < 20 THEN 'Low' WHEN spend < 40 THEN 'Medium' ELSE 'High' END AS segment
FROM customer_spend
