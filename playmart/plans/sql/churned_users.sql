WITH k AS (SELECT * FROM play_log WHERE userId <> ''),
c AS (SELECT userId, min(ts) AS cancel_ts FROM k
      WHERE page = 'Cancellation Confirmation' AND ts IS NOT NULL GROUP BY userId),
l AS (SELECT k.userId, min(k.level) AS level_at_cancel FROM k JOIN c ON k.userId = c.userId AND k.ts = c.cancel_ts
      WHERE k.page = 'Cancellation Confirmation' GROUP BY k.userId),
p AS (SELECT DISTINCT userId, ts, level, sessionId, location, userAgent, song, artist FROM k WHERE page = 'NextSong'),
ps AS (SELECT userId, count(*)::BIGINT AS plays, max(ts) AS last_play FROM p GROUP BY userId)
SELECT CAST(c.userId AS INT) AS user_id, cancel_ts, level_at_cancel, coalesce(plays, 0)::BIGINT AS plays, last_play
FROM c LEFT JOIN l USING (userId) LEFT JOIN ps USING (userId)
