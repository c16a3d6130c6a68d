SELECT segment, count(*) AS buyer_count,
       ((200 * sum(purchase_count) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_purchases
FROM (${customer_segments})
GROUP BY segment
