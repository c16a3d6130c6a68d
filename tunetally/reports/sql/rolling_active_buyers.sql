WITH visits AS (
    SELECT DISTINCT customer_id, invoice_date::DATE AS visit_day,
           min(invoice_date::DATE) OVER (PARTITION BY customer_id) AS first_day
    FROM (${dated_purchases})
), calendar AS (
    SELECT unnest(generate_series(min(visit_day), max(visit_day), INTERVAL 1 DAY))::DATE AS sale_date FROM visits
)
SELECT sale_date,
       count(DISTINCT customer_id) FILTER (visit_day = sale_date) AS day_buyers,
       count(DISTINCT customer_id) AS buyers_30d,
       count(DISTINCT customer_id) FILTER (first_day = sale_date) AS new_buyers
FROM calendar LEFT JOIN visits ON visit_day BETWEEN sale_date - 29 AND sale_date
GROUP BY sale_date
