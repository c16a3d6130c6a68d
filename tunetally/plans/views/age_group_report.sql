SELECT CASE WHEN age < 18 THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45'
            WHEN age <= 55 THEN '46-55' WHEN age <= 70 THEN '56-70' END AS age_group,
       sum(purchases * copies) AS purchase_count,
       double(sum(spend * copies)) AS total_revenue
FROM customer_spend JOIN customer_ages USING (customer_id)
GROUP BY ALL
ORDER BY age_group
