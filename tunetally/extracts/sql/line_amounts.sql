SELECT invoice_line_id, revenue::DOUBLE AS revenue FROM (${reports/priced_lines})
