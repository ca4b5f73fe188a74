WITH e AS (SELECT *, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS d
           FROM play_log WHERE userId <> '' AND ts IS NOT NULL)
SELECT CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start,
       count(DISTINCT userId)::BIGINT AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END)::BIGINT AS paying_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN userId END)::BIGINT AS listeners
FROM e GROUP BY 1
