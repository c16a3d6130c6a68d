SELECT billing_city, sum(total)::DOUBLE AS total_revenue FROM invoices GROUP BY billing_city
