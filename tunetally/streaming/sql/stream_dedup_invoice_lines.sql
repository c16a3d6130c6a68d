SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM (${reports/distinct_lines})
