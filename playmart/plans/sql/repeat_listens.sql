WITH p AS (SELECT DISTINCT ts, userId, level, sessionId, location, userAgent, song, artist
           FROM play_log WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL AND artist IS NOT NULL)
SELECT CAST(userId AS INT) AS user_id, song, artist, count(*)::BIGINT AS plays,
       count(DISTINCT floor(ts / 86400000))::BIGINT AS days
FROM p GROUP BY userId, song, artist HAVING count(*) >= 3
