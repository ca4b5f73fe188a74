WITH p AS (SELECT userId AS u, ts AS s, ts + 1000 * CAST(floor(least(length, 1e11)) AS BIGINT) AS e FROM play_log
           WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL AND length >= 1 AND isfinite(length)),
q AS (SELECT *, max(e) OVER (PARTITION BY u ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM p),
r AS (SELECT *, sum(CASE WHEN s <= before THEN 0 ELSE 1 END) OVER (PARTITION BY u ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run FROM q),
i AS (SELECT min(s) AS s, max(e) AS e FROM r GROUP BY u, run),
d AS (SELECT DISTINCT s // 86400000 AS dn FROM p),
c AS (SELECT s AS t, 1 AS x FROM i UNION ALL SELECT e, -1 FROM i UNION ALL SELECT dn * 86400000, 0 FROM d),
n AS (SELECT t, sum(sum(x)) OVER (ORDER BY t) AS n FROM c GROUP BY t),
o AS (SELECT *, row_number() OVER (PARTITION BY t // 86400000 ORDER BY n DESC, t) AS k FROM n)
SELECT DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, CAST(n AS BIGINT) AS peak_listeners, t AS peak_ts
FROM o JOIN d ON dn = t // 86400000 WHERE k = 1
