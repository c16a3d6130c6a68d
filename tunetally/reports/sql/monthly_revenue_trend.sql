WITH months AS (
    SELECT billing_country, date_trunc('month', invoice_date)::DATE AS month_start, count(*) AS n, sum(total) AS amount
    FROM (${distinct_invoices}) WHERE invoice_date IS NOT NULL GROUP BY 1, 2
), calendar AS (
    SELECT billing_country,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM months GROUP BY 1
), filled AS (
    SELECT c.*, coalesce(n, 0) AS invoice_count, coalesce(amount, 0) AS amount
    FROM calendar c
    LEFT JOIN months m ON c.billing_country IS NOT DISTINCT FROM m.billing_country AND c.month_start = m.month_start
)
SELECT billing_country, month_start, invoice_count,
       amount::DOUBLE AS revenue,
       (sum(amount) OVER w)::DOUBLE AS running_revenue,
       CASE WHEN lag(amount, 12) OVER w > 0
            THEN (amount - lag(amount, 12) OVER w)::DOUBLE / (lag(amount, 12) OVER w)::DOUBLE END AS yearly_growth
FROM filled
WINDOW w AS (PARTITION BY billing_country ORDER BY month_start)
