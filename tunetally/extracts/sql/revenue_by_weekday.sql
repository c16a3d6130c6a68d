SELECT dayname(invoice_date) AS weekday, sum(total)::DOUBLE AS total_revenue FROM invoices GROUP BY 1
