SELECT * FROM (${segment_report})
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY top_genre NULLS FIRST) = 1
ORDER BY segment
