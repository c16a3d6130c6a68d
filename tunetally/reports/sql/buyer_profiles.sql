SELECT customer_id,
       coalesce(sum(total), 0) AS total_revenue,
       count(*) AS purchase_count,
       (max(max(invoice_date::DATE)) OVER () - max(invoice_date::DATE))::INTEGER AS recency_days
FROM (${dated_purchases})
GROUP BY customer_id
