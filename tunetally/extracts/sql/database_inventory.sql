SELECT table_name, count(*)::INTEGER AS column_count, max(row_count) AS row_count
FROM (${quality/profile_columns})
GROUP BY table_name
