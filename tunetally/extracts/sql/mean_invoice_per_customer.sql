SELECT customer_id, (sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DOUBLE / 100 AS mean_total
FROM (SELECT customer_id, (sum(total) * 100)::HUGEINT AS cents, count(total) AS n FROM invoices GROUP BY 1 HAVING n > 0)
