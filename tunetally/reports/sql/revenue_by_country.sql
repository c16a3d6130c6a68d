SELECT nullif(billing_country, '') AS billing_country, sum(total)::DOUBLE AS total_revenue
FROM invoices
GROUP BY 1
ORDER BY sum(total) DESC NULLS LAST, 1 NULLS FIRST
