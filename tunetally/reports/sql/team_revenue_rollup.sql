WITH RECURSIVE teams AS (
    SELECT employee_id, employee_id AS member FROM employees
    UNION
    SELECT teams.employee_id, staff.employee_id FROM teams JOIN employees staff ON staff.reports_to = teams.member
), depths AS (
    SELECT employee_id, 0 AS depth FROM employees WHERE reports_to IS NULL
    UNION ALL
    SELECT staff.employee_id, depth + 1 FROM depths JOIN employees staff ON staff.reports_to = depths.employee_id
)
SELECT employee_id, depth,
       count(DISTINCT member) AS team_size,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(total), 0)::DOUBLE AS total_revenue
FROM teams
LEFT JOIN depths USING (employee_id)
LEFT JOIN (SELECT DISTINCT customer_id, support_rep_id FROM store_customers) ON support_rep_id = member
LEFT JOIN (${distinct_invoices}) USING (customer_id)
GROUP BY employee_id, depth
