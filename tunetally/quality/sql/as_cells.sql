UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
