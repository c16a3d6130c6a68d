SELECT track_id, unit_price,
       ((cents // 2 + CASE WHEN abs(cents) % 4 = 3 THEN sign(cents) ELSE 0 END) * 0.01)::DECIMAL(18, 2) AS sale_price
FROM (SELECT *, (unit_price::DECIMAL(28, 2) * 100)::BIGINT AS cents FROM tracks)
