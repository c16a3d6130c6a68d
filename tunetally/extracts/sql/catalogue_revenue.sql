SELECT track_id, track_name, sum(revenue)::DOUBLE AS total_revenue
FROM tracks LEFT JOIN (${reports/priced_lines}) USING (track_id)
GROUP BY track_id, track_name
