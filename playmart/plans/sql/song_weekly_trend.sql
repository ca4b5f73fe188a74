WITH p AS (SELECT DISTINCT ts, userId, level, sessionId, location, userAgent, song, artist
           FROM play_log WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS dd FROM p),
w AS (SELECT song, artist, CAST(dd - CAST(isodow(dd) - 1 AS INTEGER) AS DATE) AS week_start,
             count(*)::BIGINT AS plays FROM d GROUP BY 1, 2, 3)
SELECT a.song, a.artist, a.week_start, a.plays, coalesce(b.plays, 0)::BIGINT AS prev_plays
FROM w a LEFT JOIN w b ON a.song = b.song AND a.artist = b.artist AND b.week_start = a.week_start - 7
