SELECT customer_id, sum(total) AS spend, count(*) AS purchases
FROM invoices
GROUP BY customer_id
