SELECT track_id, sum(revenue)::DOUBLE AS track_revenue FROM (${priced_lines}) GROUP BY track_id
