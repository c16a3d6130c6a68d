SELECT invoice_id, coalesce(total, 0)::DOUBLE AS total FROM invoices
