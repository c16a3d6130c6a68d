WITH genre_sales AS (
    SELECT genre_id, sum(earned) AS earned FROM track_sales JOIN tracks USING (track_id) GROUP BY genre_id
)
SELECT nullif(genre_name, '') AS genre_name, double(earned) AS total_revenue
FROM genre_sales JOIN genres USING (genre_id)
ORDER BY earned DESC, genre_id
LIMIT 5
