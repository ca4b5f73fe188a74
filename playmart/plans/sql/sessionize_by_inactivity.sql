WITH ev AS (SELECT DISTINCT * EXCLUDE (src_file) FROM play_log WHERE userId <> '' AND ts IS NOT NULL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev_ts FROM ev),
s AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY userId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
      FROM l)
SELECT CAST(userId AS INT) AS user_id, CAST(sn AS INT) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE page = 'NextSong')::BIGINT AS plays,
       count(DISTINCT sessionId)::BIGINT AS source_sessions
FROM s GROUP BY userId, sn
