SELECT table_name, column_name, column_no,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '-?(0|[1-9][0-9]*)')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?(0|[1-9][0-9]*)([.][0-9]+)?')) THEN 'decimal'
            WHEN count(cell) = count(*) FILTER (length(cell) = 19 AND try_cast(cell AS TIMESTAMP)::VARCHAR = cell)
                THEN 'timestamp'
            ELSE 'text' END AS inferred_type,
       count(cell) < count(is_cell) AS has_nulls
FROM (${quality/table_columns}) LEFT JOIN (${exported_cells}) USING (table_name, column_name)
GROUP BY table_name, column_name, column_no
