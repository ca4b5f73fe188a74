WITH d AS (SELECT src_file, CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS fd,
                  DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS td FROM play_log)
SELECT src_file, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE td IS NOT NULL AND td < fd)::BIGINT AS late_rows,
       CAST(coalesce(max(CASE WHEN td IS NOT NULL AND td < fd THEN fd - td END), 0) AS INT) AS max_days_late
FROM d GROUP BY src_file
