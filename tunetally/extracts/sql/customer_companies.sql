SELECT customer_id,
       coalesce(
           nullif(company, ''),
           ['Alderquay Freight', 'Brindlemere Mills', 'Corvenna Optics', 'Duskwater Press', 'Elmharrow Foods',
            'Fenwhistle Labs', 'Gravenholt Tools', 'Hollowmint Studio']
           [1 + ('0x' || substr(md5('1:' || customer_id), 1, 8))::BIGINT * 8 // 4294967296]
       ) AS company
FROM store_customers
