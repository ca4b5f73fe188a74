WITH ev AS (SELECT DISTINCT userId, ts, level, artist, auth, firstName, gender, itemInSession, lastName, length,
                   location, method, page, registration, sessionId, song, status, userAgent
            FROM play_log WHERE userId <> '' AND ts IS NOT NULL AND level IS NOT NULL),
l AS (SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS pl FROM ev),
s AS (SELECT *, sum(CASE WHEN pl IS NULL OR pl <> level THEN 1 ELSE 0 END)
                  OVER (PARTITION BY userId ORDER BY ts, level ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pn
      FROM l),
p AS (SELECT userId, pn, min(level) AS level, min(ts) AS valid_from, count(*)::BIGINT AS events FROM s GROUP BY 1, 2)
SELECT CAST(userId AS INT) AS user_id, level, valid_from,
       lead(valid_from) OVER (PARTITION BY userId ORDER BY pn) AS valid_to, events
FROM p
