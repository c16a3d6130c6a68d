WITH states AS (
    SELECT ${invoice_columns}, received_at, record_id FROM (${parsed_records}) WHERE reason IS NULL
    UNION ALL
    SELECT DISTINCT invoice_id, customer_id, invoice_date, nullif(COLUMNS('billing_.*'), ''), total, NULL, NULL
    FROM invoices
), versions AS (
    SELECT * FROM states
    WINDOW arrival AS (PARTITION BY invoice_id ORDER BY received_at NULLS FIRST, record_id)
    QUALIFY (${invoice_columns}) IS DISTINCT FROM lag((${invoice_columns})) OVER arrival
)
SELECT invoice_id, (row_number() OVER arrival)::INTEGER AS version_no,
       customer_id, invoice_date, billing_country, total,
       received_at AS valid_from, lead(received_at) OVER arrival AS valid_to
FROM versions
WINDOW arrival AS (PARTITION BY invoice_id ORDER BY received_at NULLS FIRST, record_id)
