SELECT *
FROM (SELECT country, count(*) AS customer_count FROM store_customers GROUP BY 1)
JOIN (SELECT billing_country AS country, count(*) AS invoice_count FROM invoices GROUP BY 1) USING (country)
