WITH d AS (SELECT DISTINCT userId, CAST(floor(ts / 86400000) AS BIGINT) AS dn FROM play_log
           WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL),
g AS (SELECT userId, dn, dn - row_number() OVER (PARTITION BY userId ORDER BY dn) AS grp FROM d),
r AS (SELECT userId, grp, count(*) AS len, min(dn) AS start FROM g GROUP BY userId, grp),
b AS (SELECT userId, sum(len) AS play_days, max(len) AS longest FROM r GROUP BY userId)
SELECT CAST(b.userId AS INT) AS user_id, CAST(b.play_days AS BIGINT) AS play_days, CAST(b.longest AS INT) AS longest_streak,
       DATE '1970-01-01' + CAST(min(r.start) AS INTEGER) AS streak_start
FROM b JOIN r ON r.userId = b.userId AND r.len = b.longest GROUP BY b.userId, b.play_days, b.longest
