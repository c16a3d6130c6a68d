SELECT album_id, sum(revenue)::DOUBLE AS total_revenue
FROM (${reports/priced_lines}) JOIN tracks USING (track_id)
GROUP BY album_id
