WITH r AS (SELECT userId, CAST(min(registration) AS BIGINT) AS reg FROM play_log WHERE userId <> ''
           GROUP BY userId HAVING min(registration) IS NOT NULL),
d AS (SELECT DATE '1970-01-01' + CAST(floor(reg / 86400000) AS INTEGER) AS dd FROM r)
SELECT CAST(dd - CAST(isodow(dd) - 1 AS INTEGER) AS DATE) AS week_start, count(*)::BIGINT AS users FROM d GROUP BY 1
