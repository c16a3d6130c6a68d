SELECT genre_id, media_type_id,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_refunded,
       coalesce(-sum(revenue) FILTER (quantity < 0), 0)::DOUBLE AS paid_back,
       units_refunded / nullif(units_sold, 0) AS refund_rate
FROM (${distinct_lines}) JOIN tracks USING (track_id)
GROUP BY genre_id, media_type_id
