SELECT billing_country, count(DISTINCT customer_id) AS buyer_count FROM invoices GROUP BY billing_country
