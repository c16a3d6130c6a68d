WITH customers AS (
    SELECT customer_id, coalesce(nullif(country, ''), 'Unknown') AS country FROM store_customers
), raw AS (
    SELECT country, sum(total) AS amount FROM customers JOIN invoices USING (customer_id) GROUP BY 1
), clean AS (
    SELECT country, sum(total) AS amount
    FROM (${reports/home_countries}) JOIN (${reports/distinct_invoices}) USING (customer_id) GROUP BY 1
)
SELECT country,
       count(*) AS raw_customers,
       count(DISTINCT customer_id) AS clean_customers,
       coalesce(raw.amount, 0)::DOUBLE AS raw_revenue,
       coalesce(clean.amount, 0)::DOUBLE AS clean_revenue,
       (coalesce(raw.amount, 0) - coalesce(clean.amount, 0))::DOUBLE AS overstated
FROM customers LEFT JOIN raw USING (country) LEFT JOIN clean USING (country)
GROUP BY country, raw.amount, clean.amount
