WITH log AS (SELECT *, CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS fd FROM play_log),
newest AS (SELECT max(fd) AS d FROM log),
ev AS (SELECT DISTINCT userId, ts, level, artist, auth, firstName, gender, itemInSession, lastName, length,
                   location, method, page, registration, sessionId, song, status, userAgent
            FROM log WHERE userId <> '' AND level IS NOT NULL AND CAST(epoch_ms(ts) AS DATE) >= fd - 11),
l AS (SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS pl FROM ev),
s AS (SELECT *, count(*) FILTER (pl IS NULL OR pl <> level)
                  OVER (PARTITION BY userId ORDER BY ts, level ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pn
      FROM l),
p AS (SELECT userId, pn, min(level) AS level, min(ts) AS valid_from, count(*) AS events FROM s GROUP BY 1, 2),
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY userId ORDER BY pn) AS valid_to FROM p)
SELECT CAST(userId AS INT) AS user_id, level, valid_from, valid_to, events
FROM n, newest WHERE CAST(epoch_ms(valid_to) AS DATE) < d - 11
