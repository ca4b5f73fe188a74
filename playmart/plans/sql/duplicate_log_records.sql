WITH r AS (SELECT src_file, count(*)::BIGINT AS rows FROM play_log GROUP BY src_file),
d AS (SELECT DISTINCT * FROM play_log),
f AS (SELECT src_file, min(src_file) OVER (PARTITION BY artist, auth, firstName, gender, itemInSession, lastName,
             length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId) AS ff
      FROM d)
SELECT r.src_file, r.rows, r.rows - count(*)::BIGINT AS repeats,
       count(*) FILTER (WHERE ff < f.src_file)::BIGINT AS redelivered
FROM r JOIN f USING (src_file) GROUP BY r.src_file, r.rows
