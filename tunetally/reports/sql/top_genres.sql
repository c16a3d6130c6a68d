SELECT nullif(genre_name, '') AS genre_name, sum(revenue)::DOUBLE AS total_revenue
FROM (${priced_lines}) JOIN tracks USING (track_id) JOIN genres USING (genre_id)
GROUP BY genre_id, 1
ORDER BY sum(revenue) DESC NULLS LAST, genre_id
LIMIT 5
