WITH kept AS (SELECT song_id, title, artist_name, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY year DESC NULLS FIRST, duration DESC NULLS FIRST,
           title ASC NULLS LAST, artist_id ASC NULLS LAST, artist_name ASC NULLS LAST) AS rn
    FROM song_records) WHERE rn = 1),
p AS (SELECT ts, userId, level, sessionId, location, userAgent, song, artist, max(length) AS length
      FROM play_log WHERE page = 'NextSong'
      GROUP BY ts, userId, level, sessionId, location, userAgent, song, artist)
SELECT k.song_id, count(*)::BIGINT AS plays,
       count(*) FILTER (WHERE abs(p.length - k.duration) > 1.0)::BIGINT AS mismatched,
       max(abs(p.length - k.duration)) AS max_abs_diff
FROM p JOIN kept k ON p.song = k.title AND p.artist = k.artist_name
WHERE p.length IS NOT NULL GROUP BY k.song_id HAVING count(*) FILTER (WHERE abs(p.length - k.duration) > 1.0) >= 1
