WITH totals (report_name, row_count, measure_sum) AS (
    SELECT 'top_countries', count(*), fsum(customer_count) FROM (${reports/top_countries})
    UNION ALL SELECT 'revenue_by_country', count(*), fsum(total_revenue) FROM (${reports/revenue_by_country})
    UNION ALL SELECT 'country_summary', count(*), fsum(total_revenue) FROM (${reports/country_summary})
    UNION ALL SELECT 'top_tracks', count(*), fsum(total_revenue) FROM (${reports/top_tracks})
    UNION ALL SELECT 'top_genres', count(*), fsum(total_revenue) FROM (${reports/top_genres})
    UNION ALL SELECT 'top_customers', count(*), fsum(total_revenue) FROM (${reports/top_customers})
    UNION ALL SELECT 'age_group_report', count(*), fsum(total_revenue) FROM (${reports/age_group_report})
    UNION ALL SELECT 'segment_report', count(*), fsum(avg_purchases) FROM (${reports/segment_report})
    UNION ALL SELECT 'playlist_report', count(*), fsum(track_revenue) FROM (${reports/playlist_report})
)
SELECT report_name, row_count, coalesce(round(measure_sum, 2), 0) AS measure_sum FROM totals
