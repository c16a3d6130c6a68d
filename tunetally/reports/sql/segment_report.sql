SELECT segment, avg_purchases, genre_name AS top_genre
FROM (${segment_avg_purchases}) JOIN (${segment_genre_counts}) USING (segment)
QUALIFY genre_count = max(genre_count) OVER (PARTITION BY segment)
ORDER BY segment, top_genre NULLS FIRST
