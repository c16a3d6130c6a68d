SELECT track_id, sum(unit_price * quantity) AS earned
FROM invoice_lines
GROUP BY track_id
