WITH k AS (SELECT * FROM play_log WHERE userId <> ''),
ev AS (SELECT userId, count(*)::BIGINT AS events, count(DISTINCT sessionId)::BIGINT AS sessions
       FROM (SELECT DISTINCT * EXCLUDE (src_file) FROM k) GROUP BY userId),
p AS (SELECT ts, userId, level, sessionId, location, userAgent, song, artist, max(length) AS length
      FROM k WHERE page = 'NextSong'
      GROUP BY ts, userId, level, sessionId, location, userAgent, song, artist),
ps AS (SELECT userId, count(*)::BIGINT AS plays,
              count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END)::BIGINT
                AS distinct_songs,
              sum(length) AS seconds, min(ts) AS first_play, max(ts) AS last_play
       FROM p GROUP BY userId)
SELECT CAST(ev.userId AS INT) AS user_id, events, coalesce(plays, 0)::BIGINT AS plays,
       coalesce(distinct_songs, 0)::BIGINT AS distinct_songs, coalesce(seconds, 0)::DOUBLE AS seconds,
       sessions, first_play, last_play
FROM ev LEFT JOIN ps USING (userId)
