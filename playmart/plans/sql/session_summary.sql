WITH ev AS (SELECT DISTINCT * EXCLUDE (src_file) FROM play_log WHERE sessionId IS NOT NULL AND ts IS NOT NULL)
SELECT CAST(sessionId AS BIGINT) AS session_id, userId AS user_id, min(ts) AS start_ts, max(ts) AS end_ts,
       max(ts) - min(ts) AS duration_ms, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE page = 'NextSong')::BIGINT AS plays,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0)::DOUBLE AS seconds
FROM ev GROUP BY sessionId, userId
