SELECT DISTINCT customer_id, ${title_case_names}, coalesce(email, 'Unknown') AS email, phone
FROM (SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM store_customers)
ORDER BY 3 NULLS FIRST, 1
