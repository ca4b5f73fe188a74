WITH ev AS (SELECT DISTINCT * EXCLUDE (src_file) FROM play_log)
SELECT page, count(*)::BIGINT AS events,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END)::BIGINT AS users,
       count(*) FILTER (WHERE userId IS NULL OR userId = '')::BIGINT AS guest_events
FROM ev GROUP BY page
