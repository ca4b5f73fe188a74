WITH ev AS (SELECT DISTINCT * EXCLUDE (src_file) FROM play_log)
SELECT CASE WHEN contains(userAgent, 'Firefox/') THEN 'firefox'
            WHEN contains(userAgent, 'Chrome/') THEN 'chrome'
            WHEN contains(userAgent, 'Safari/') THEN 'safari' ELSE 'other' END AS family,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE status = 404)::BIGINT AS errors,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END)::BIGINT AS users
FROM ev GROUP BY 1
