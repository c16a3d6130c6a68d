SELECT DISTINCT *, unit_price::DECIMAL(28, 2) * quantity AS revenue FROM invoice_lines
