WITH yearly AS (
    SELECT customer_id, year(invoice_date)::INTEGER AS sale_year, ${segment_of_total} AS segment
    FROM (${dated_purchases})
    GROUP BY 1, 2
)
SELECT sale_year,
       coalesce(earlier.segment, 'None') AS from_segment,
       coalesce(yearly.segment, 'None') AS to_segment,
       count(*) AS customer_count
FROM yearly
FULL JOIN (SELECT customer_id, sale_year + 1 AS sale_year, segment FROM yearly) earlier USING (customer_id, sale_year)
WHERE sale_year > (SELECT min(sale_year) FROM yearly) AND sale_year <= (SELECT max(sale_year) FROM yearly)
GROUP BY 1, 2, 3
