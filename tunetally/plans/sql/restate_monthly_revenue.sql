SELECT date_trunc('month', invoice_date)::DATE AS month_start,
       nullif(billing_country, '') AS billing_country,
       count(*) FILTER (side = 1) AS invoice_count,
       coalesce(sum(total) FILTER (side = 1), 0)::DOUBLE AS total_revenue,
       coalesce(sum(side * total::DECIMAL(28, 2)), 0)::DOUBLE AS revenue_change
FROM (SELECT *, 1 AS side FROM (${upsert_invoices}) UNION ALL SELECT DISTINCT *, -1 FROM invoices)
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2
