SELECT CASE grouping(genre_id, media_type_id)
           WHEN 0 THEN 'genre_media' WHEN 1 THEN 'genre' WHEN 2 THEN 'media' ELSE 'all' END AS grain,
       genre_id, media_type_id,
       count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       coalesce(sum((t.unit_price::DECIMAL(28, 2) - l.unit_price) * quantity), 0)::DOUBLE AS reduction
FROM (${distinct_lines}) l JOIN tracks t USING (track_id)
GROUP BY CUBE (genre_id, media_type_id)
HAVING count(*) > 0
