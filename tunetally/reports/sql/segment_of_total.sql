CASE WHEN sum(total) < 20 THEN 'Low' WHEN sum(total) < 40 THEN 'Medium' ELSE 'High' END
