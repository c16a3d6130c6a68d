SELECT invoice_id, sum(revenue)::DOUBLE AS lines_total FROM (${reports/priced_lines}) GROUP BY invoice_id
