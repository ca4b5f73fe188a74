WITH p AS (SELECT ts, userId, level, sessionId, location, userAgent, song, artist, min(itemInSession) AS item
           FROM play_log
           WHERE page = 'NextSong' AND sessionId IS NOT NULL AND ts IS NOT NULL AND song IS NOT NULL
             AND artist IS NOT NULL AND userId <> ''
           GROUP BY ts, userId, level, sessionId, location, userAgent, song, artist),
t AS (SELECT lag(song) OVER w AS from_song, lag(artist) OVER w AS from_artist, song AS to_song, artist AS to_artist
      FROM p WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, item NULLS FIRST, song, artist))
SELECT from_song, from_artist, to_song, to_artist, count(*)::BIGINT AS transitions
FROM t WHERE from_song IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
