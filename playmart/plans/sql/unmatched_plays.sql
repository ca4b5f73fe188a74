WITH p AS (SELECT DISTINCT ts, userId, level, sessionId, location, userAgent, song, artist
           FROM play_log WHERE page = 'NextSong'),
m AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist))
SELECT song, artist, count(*)::BIGINT AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END)::BIGINT AS listeners,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM m GROUP BY song, artist
