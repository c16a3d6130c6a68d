SELECT country AS home_country,
       coalesce(nullif(billing_country, ''), 'Unknown') AS billing_country,
       count(DISTINCT customer_id) AS buyer_count,
       count(*) AS invoice_count,
       coalesce(sum(total), 0)::DOUBLE AS total_revenue
FROM (${distinct_invoices}) JOIN (${home_countries}) USING (customer_id)
GROUP BY 1, 2
