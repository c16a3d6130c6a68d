SELECT nullif(billing_country, '') AS billing_country, double(sum(total)) AS total_revenue
FROM invoices
GROUP BY ALL
ORDER BY sum(total) DESC, 1
