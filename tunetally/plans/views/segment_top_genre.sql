SELECT segment, min_by(genre_name, struct(-genre_count, genre_name)) AS top_genre
FROM segment_genre_counts
GROUP BY segment
