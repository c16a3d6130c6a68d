WITH invoice_csv_records AS (SELECT * FROM main.invoice_csv_records WHERE received_at <= '2026-12-01')
SELECT nullif(billing_country, '') AS billing_country, count(*) AS invoice_count, sum(total)::DOUBLE AS total_revenue
FROM (${upsert_invoices})
GROUP BY 1
