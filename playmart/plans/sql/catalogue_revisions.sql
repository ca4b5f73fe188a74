WITH r AS (SELECT DISTINCT * EXCLUDE (src_file) FROM song_records WHERE song_id IS NOT NULL)
SELECT song_id, count(*)::BIGINT AS records, count(DISTINCT year)::BIGINT AS years,
       min(duration) AS min_duration, max(duration) AS max_duration,
       count(DISTINCT artist_name)::BIGINT AS artist_names
FROM r GROUP BY song_id HAVING count(*) >= 2
