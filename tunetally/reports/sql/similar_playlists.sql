WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size FROM (${playlist_entries}) QUALIFY size >= 5
)
SELECT a.playlist_id, b.playlist_id AS other_playlist_id,
       count(*) AS shared_tracks,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM entries a JOIN entries b ON a.track_id = b.track_id AND a.playlist_id < b.playlist_id
GROUP BY a.playlist_id, b.playlist_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
