WITH pieces AS (
    SELECT track_id, unnest(regexp_split_to_array(composer, '[,/&]')) AS piece FROM tracks
), credits AS (
    SELECT DISTINCT track_id, lower(trim(piece, ' ')) AS composer_name FROM pieces WHERE trim(piece, ' ') <> ''
), earnings AS (
    SELECT composer_name, (coalesce(revenue, 0) * 100)::HUGEINT AS cents,
           count(*) OVER (PARTITION BY track_id) AS sharers
    FROM credits
    LEFT JOIN (SELECT track_id, sum(revenue) AS revenue FROM (${distinct_lines}) GROUP BY 1) USING (track_id)
)
SELECT composer_name,
       count(*) AS track_count,
       sum(cents)::DOUBLE / 100 AS credited_revenue,
       sum(sign(cents) * ((2 * abs(cents) + sharers) // (2 * sharers)))::DOUBLE / 100 AS shared_revenue
FROM earnings
GROUP BY composer_name
