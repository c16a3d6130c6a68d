SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (${table_columns})
LEFT JOIN (SELECT *, count(*) AS n FROM (${table_cells}) GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name
