WITH summaries AS (
    SELECT playlist_id,
           count(entries.track_id) AS track_count,
           count(entries.track_id) - count(sold.track_id) AS unsold_count,
           coalesce(sum(duration_ms), 0)::BIGINT AS duration_ms,
           coalesce(sum(revenue), 0)::DOUBLE AS track_revenue,
           list(entries.track_id ORDER BY entries.track_id) AS contents
    FROM playlists
    LEFT JOIN (${playlist_entries}) entries USING (playlist_id)
    LEFT JOIN tracks USING (track_id)
    LEFT JOIN (SELECT track_id, sum(revenue) AS revenue FROM (${distinct_lines}) GROUP BY 1) sold USING (track_id)
    GROUP BY playlist_id
)
SELECT * EXCLUDE (contents),
       CASE WHEN track_count > 0 THEN min(playlist_id) OVER (PARTITION BY contents) END AS same_tracks_as
FROM summaries
