SELECT table_name, column_name, true AS is_cell,
       CASE WHEN column_name LIKE '%_date' THEN left(cell, 19) ELSE nullif(cell, '') END AS cell
FROM (${quality/table_cells})
