WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM store_customers WHERE email LIKE '%@%'
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM store_customers WHERE length(digits) >= 7
), holders AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS other FROM contacts
), links AS (
    SELECT customer_id, other FROM holders UNION SELECT other, customer_id FROM holders
), reach AS (
    SELECT customer_id, customer_id AS origin FROM store_customers
    WHERE customer_id NOT IN (SELECT customer_id FROM links WHERE other < customer_id)
    UNION
    SELECT other, origin FROM reach JOIN links USING (customer_id)
), accounts AS (
    SELECT customer_id, min(origin) AS person_id FROM reach GROUP BY 1
)
SELECT customer_id, person_id,
       count(*) OVER person AS account_count,
       coalesce(sum(spend) OVER person, 0)::DOUBLE AS person_revenue
FROM accounts
LEFT JOIN (SELECT customer_id, sum(total) AS spend FROM (${reports/distinct_invoices}) GROUP BY 1) USING (customer_id)
WINDOW person AS (PARTITION BY person_id)
