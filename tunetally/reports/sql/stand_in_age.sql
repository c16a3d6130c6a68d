(18 + ('0x' || substr(md5('42:' || customer_id), 1, 8))::BIGINT % 53)::INTEGER
