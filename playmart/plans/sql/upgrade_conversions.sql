WITH e AS (SELECT * FROM play_log WHERE userId <> '' AND ts IS NOT NULL),
u AS (SELECT userId, min(ts) AS first_event, min(ts) FILTER (WHERE page = 'Submit Upgrade') AS upgrade_ts
      FROM e GROUP BY userId HAVING upgrade_ts IS NOT NULL),
p AS (SELECT DISTINCT userId, ts, level, sessionId, location, userAgent, song, artist FROM e WHERE page = 'NextSong')
SELECT CAST(u.userId AS INT) AS user_id, first_event, upgrade_ts,
       CAST(floor((upgrade_ts - first_event) / 86400000) AS BIGINT) AS days_to_upgrade,
       (SELECT count(*) FROM p WHERE p.userId = u.userId AND p.ts < u.upgrade_ts)::BIGINT AS plays_before
FROM u
