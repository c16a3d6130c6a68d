SELECT billing_country,
       first(billing_country) OVER (
           PARTITION BY lower(trim(billing_country, ' ')) ORDER BY count(*) DESC, billing_country
       ) AS usual_spelling,
       count(*) AS invoice_count,
       coalesce(sum(total), 0)::DOUBLE AS total_revenue
FROM invoices
GROUP BY billing_country
QUALIFY billing_country <> usual_spelling
