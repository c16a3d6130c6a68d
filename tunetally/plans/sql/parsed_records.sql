WITH split AS (
    SELECT *,
           regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS is_record,
           [nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS f
    FROM invoice_csv_records
), typed AS (
    SELECT *,
           CASE WHEN is_record AND len(f) = 9 AND regexp_full_match(f[1], '[0-9]{1,18}([.]0)?')
                THEN try_cast(split_part(f[1], '.', 1) AS BIGINT) END AS invoice_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]{1,18}([.]0)?')
                THEN try_cast(split_part(f[2], '.', 1) AS BIGINT) END AS customer_id,
           CASE WHEN length(f[3]) = 19 AND try_cast(f[3] AS TIMESTAMP)::VARCHAR = f[3]
                THEN try_cast(f[3] AS TIMESTAMP) END AS invoice_date,
           f[4] AS billing_address, f[5] AS billing_city, f[6] AS billing_state,
           f[7] AS billing_country, f[8] AS billing_postal_code,
           CASE WHEN regexp_full_match(f[9], '-?[0-9]{1,16}([.][0-9]{1,2})?')
                THEN try_cast(f[9] AS DECIMAL(18, 2)) END AS total
    FROM split
)
SELECT *,
       CASE WHEN coalesce(record_text, '') = '' THEN 'blank'
            WHEN NOT is_record THEN 'bad_quoting'
            WHEN len(f) <> 9 THEN 'field_count'
            WHEN invoice_id IS NULL THEN 'bad_invoice_id'
            WHEN f[2] IS NOT NULL AND customer_id IS NULL THEN 'bad_customer_id'
            WHEN f[3] IS NOT NULL AND invoice_date IS NULL THEN 'bad_date'
            WHEN f[9] IS NOT NULL AND total IS NULL THEN 'bad_total' END AS reason
FROM typed
