WITH purchases AS (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM (${dated_purchases})
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_buyers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(total), 0)::DOUBLE AS revenue
FROM purchases JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
