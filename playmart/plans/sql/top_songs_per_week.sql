WITH p AS (SELECT DISTINCT ts, userId, level, sessionId, location, userAgent, song, artist
           FROM play_log WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS dd FROM p),
c AS (SELECT CAST(dd - CAST(isodow(dd) - 1 AS INTEGER) AS DATE) AS week_start, song, artist,
             count(*)::BIGINT AS plays FROM d GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song, artist) AS rn FROM c)
SELECT week_start, CAST(rn AS INT) AS rank, song, artist, plays FROM r WHERE rn <= 5
