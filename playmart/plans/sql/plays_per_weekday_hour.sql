WITH p AS (SELECT DISTINCT ts, userId, level, sessionId, location, userAgent, song, artist
           FROM play_log WHERE page = 'NextSong')
SELECT CAST((floor(ts / 86400000)::BIGINT + 4) % 7 AS INT) AS weekday,
       CAST((ts % 86400000) // 3600000 AS INT) AS hour,
       count(*)::BIGINT AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END)::BIGINT AS listeners
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2
