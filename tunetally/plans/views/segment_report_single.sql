SELECT segment, avg_purchases, top_genre
FROM segment_avg_purchases JOIN segment_top_genre USING (segment)
ORDER BY segment
