WITH kept AS (SELECT song_id, title, artist_id, artist_name FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY year DESC NULLS FIRST, duration DESC NULLS FIRST,
           title ASC NULLS LAST, artist_id ASC NULLS LAST, artist_name ASC NULLS LAST) AS rn
    FROM song_records) WHERE rn = 1),
plays AS (SELECT DISTINCT ts, CAST(NULLIF(userId, '') AS INT) AS userId, level, CAST(sessionId AS INT) AS sessionId,
                 location, userAgent, song, artist
          FROM play_log WHERE page = 'NextSong'),
fact AS (SELECT p.ts AS start_time, p.userId AS user_id, p.level, k.song_id, k.artist_id, p.sessionId AS session_id,
                p.location, p.userAgent AS user_agent
         FROM plays p LEFT JOIN kept k ON p.song = k.title AND p.artist = k.artist_name), artists AS (SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY year DESC NULLS FIRST,
           CASE WHEN artist_latitude IS NULL THEN 0 ELSE 1 END DESC,
           CASE WHEN artist_location IS NULL THEN 0 ELSE 1 END DESC,
           artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
           artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST) AS rn
    FROM song_records) WHERE rn = 1)
SELECT CAST(floor(a.latitude) AS INT) AS lat_cell, CAST(floor(a.longitude) AS INT) AS lon_cell,
       count(*)::BIGINT AS plays, count(DISTINCT f.artist_id)::BIGINT AS artists,
       count(DISTINCT f.user_id)::BIGINT AS listeners
FROM fact f JOIN artists a ON f.artist_id = a.artist_id
WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL GROUP BY 1, 2
