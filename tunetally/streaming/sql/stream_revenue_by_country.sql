SELECT nullif(billing_country, '') AS billing_country, count(*) AS invoice_count, sum(total)::DOUBLE AS total_revenue
FROM invoices
GROUP BY 1
