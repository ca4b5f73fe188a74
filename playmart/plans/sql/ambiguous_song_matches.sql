WITH kept AS (SELECT song_id, title, artist_id, artist_name FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY year DESC NULLS FIRST, duration DESC NULLS FIRST,
           title ASC NULLS LAST, artist_id ASC NULLS LAST, artist_name ASC NULLS LAST) AS rn
    FROM song_records) WHERE rn = 1),
plays AS (SELECT DISTINCT ts, CAST(NULLIF(userId, '') AS INT) AS userId, level, CAST(sessionId AS INT) AS sessionId,
                 location, userAgent, song, artist
          FROM play_log WHERE page = 'NextSong'),
fact AS (SELECT p.ts AS start_time, p.userId AS user_id, p.level, k.song_id, k.artist_id, p.sessionId AS session_id,
                p.location, p.userAgent AS user_agent
         FROM plays p LEFT JOIN kept k ON p.song = k.title AND p.artist = k.artist_name),
sh AS (SELECT title, artist_name, count(DISTINCT song_id)::BIGINT AS song_ids FROM kept
       GROUP BY title, artist_name HAVING count(DISTINCT song_id) >= 2)
SELECT sh.title, sh.artist_name, sh.song_ids,
       (SELECT count(*) FROM plays p WHERE p.song = sh.title AND p.artist = sh.artist_name)::BIGINT AS plays
FROM sh
