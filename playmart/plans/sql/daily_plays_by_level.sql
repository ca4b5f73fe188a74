WITH p AS (
  SELECT ts, userId, level, sessionId, location, userAgent, song, artist, max(length) AS length
  FROM play_log WHERE page = 'NextSong'
  GROUP BY ts, userId, level, sessionId, location, userAgent, song, artist)
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day, level,
       count(*)::BIGINT AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END)::BIGINT AS listeners,
       sum(length)::DOUBLE AS seconds
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2
