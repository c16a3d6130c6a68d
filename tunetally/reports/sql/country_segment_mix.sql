WITH segments AS (SELECT customer_id, ${segment_of_total} AS segment FROM (${distinct_invoices}) GROUP BY customer_id)
SELECT country,
       count(*) FILTER (segment = 'Low') AS low_count,
       count(*) FILTER (segment = 'Medium') AS medium_count,
       count(*) FILTER (segment = 'High') AS high_count,
       count(*) FILTER (segment IS NULL) AS never_bought_count
FROM (${home_countries}) LEFT JOIN segments USING (customer_id)
GROUP BY country
