SELECT unit_price, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(revenue)::DOUBLE AS revenue
FROM (${reports/priced_lines})
GROUP BY unit_price
