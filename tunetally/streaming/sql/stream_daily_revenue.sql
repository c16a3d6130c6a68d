SELECT invoice_date::DATE AS sale_date,
       count(*) AS invoice_count,
       count(*) FILTER (total < 0) AS refund_count,
       coalesce(sum(total), 0)::DOUBLE AS total_revenue,
       max(total)::DOUBLE AS largest_total
FROM (${reports/distinct_invoices})
WHERE invoice_date IS NOT NULL
GROUP BY 1
