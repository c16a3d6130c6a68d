SELECT customer_id, ('0x' || substr(md5('2:' || customer_id), 1, 8))::BIGINT / 4294967296 AS draw FROM store_customers
