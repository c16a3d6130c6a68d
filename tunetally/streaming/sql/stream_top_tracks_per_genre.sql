SELECT genre_id,
       (row_number() OVER (PARTITION BY genre_id ORDER BY sum(revenue) DESC, track_id))::INTEGER AS genre_rank,
       genre_name, track_id, track_name, sum(revenue)::DOUBLE AS total_revenue
FROM (${reports/priced_lines}) JOIN tracks USING (track_id) JOIN genres USING (genre_id)
WHERE revenue IS NOT NULL
GROUP BY genre_id, genre_name, track_id, track_name
QUALIFY genre_rank <= 10
