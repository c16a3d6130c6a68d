SELECT * FROM invoice_lines WHERE unit_price = 0
