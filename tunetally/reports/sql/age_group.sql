CASE WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45'
     WHEN age <= 55 THEN '46-55' ELSE '56-70' END
