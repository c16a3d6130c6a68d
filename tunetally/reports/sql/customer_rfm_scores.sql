SELECT customer_id, recency_days, purchase_count, total_revenue::DOUBLE AS total_revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY buyers.total_revenue) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (${buyer_profiles}) buyers
