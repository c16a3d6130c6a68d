SELECT table_name, column_name,
       count(is_cell) AS row_count,
       count(is_cell) - count(cell) AS null_count,
       coalesce(sum(length(cell)), 0)::BIGINT AS char_count
FROM (${quality/table_columns}) LEFT JOIN (${exported_cells}) USING (table_name, column_name)
GROUP BY table_name, column_name
