SELECT customers.* REPLACE (
           ${extracts/title_case_names}, companies.company AS company,
           coalesce(email, 'Unknown') AS email, coalesce(country, 'Unknown') AS country)
FROM (SELECT DISTINCT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM store_customers) customers
JOIN (SELECT DISTINCT * FROM (${extracts/customer_companies})) companies USING (customer_id)
ORDER BY 3 NULLS FIRST, customer_id
