WITH earning AS (
    SELECT track_id, sum(revenue) AS revenue FROM (${distinct_lines})
    WHERE track_id IS NOT NULL GROUP BY track_id HAVING sum(revenue) > 0
), ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER w AS so_far, sum(revenue) OVER () AS whole
    FROM earning
    WINDOW w AS (ORDER BY revenue DESC, track_id)
)
SELECT track_id, revenue::DOUBLE AS track_revenue, revenue_rank, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
