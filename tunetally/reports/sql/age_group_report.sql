SELECT ${age_group} AS age_group, count(*) AS purchase_count, sum(total)::DOUBLE AS total_revenue
FROM (SELECT customer_id, ${stand_in_age} AS age FROM store_customers) JOIN invoices USING (customer_id)
GROUP BY 1
ORDER BY 1
