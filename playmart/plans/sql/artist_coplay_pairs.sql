WITH ua AS (SELECT DISTINCT userId, artist FROM play_log WHERE userId <> '' AND page = 'NextSong' AND artist IS NOT NULL),
p AS (SELECT x.artist AS artist_a, y.artist AS artist_b, count(*)::BIGINT AS users
      FROM ua x JOIN ua y ON x.userId = y.userId AND x.artist < y.artist GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY users DESC, artist_a, artist_b) AS INT) AS rank, artist_a, artist_b, users
FROM p ORDER BY users DESC, artist_a, artist_b LIMIT 100
