SELECT track_id, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue, nullif(track_name, '') AS track_name
FROM (${priced_lines}) JOIN tracks USING (track_id)
GROUP BY 1, 3
ORDER BY coalesce(sum(revenue), 0) DESC, track_id
LIMIT 10
