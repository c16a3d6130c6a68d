SELECT 'top10_countries' AS table_name, count(*) AS row_count, coalesce(round(fsum(total_revenue), 2), 0) AS revenue_sum
FROM (${reports/country_summary})
UNION ALL
SELECT 'playlist_report', count(*), coalesce(round(fsum(track_revenue), 2), 0) FROM (${reports/playlist_report})
