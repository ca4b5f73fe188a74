WITH p AS (SELECT DISTINCT ts, userId, level, sessionId, location, userAgent, song, artist
           FROM play_log WHERE page = 'NextSong' AND artist IS NOT NULL),
c AS (SELECT artist, count(*)::BIGINT AS plays,
             count(DISTINCT CASE WHEN userId <> '' THEN userId END)::BIGINT AS listeners
      FROM p GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INT) AS rank, artist, plays, listeners
FROM c ORDER BY plays DESC, artist LIMIT 20
