SELECT segment, count(*) AS buyer_count,
       double(round(sum(purchase_count)::DECIMAL(19, 0) / count(*)::DECIMAL(19, 0), 2)) AS avg_purchases
FROM customer_segments
GROUP BY segment
