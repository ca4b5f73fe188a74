WITH e AS (SELECT userId, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS d
           FROM play_log WHERE userId <> '' AND ts IS NOT NULL),
a AS (SELECT DISTINCT userId, CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week FROM e),
c AS (SELECT userId, min(week) AS cohort_week FROM a GROUP BY userId),
s AS (SELECT cohort_week, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) // 7 AS INT) AS weeks_after, s.cohort_size,
       count(*)::BIGINT AS active
FROM a JOIN c USING (userId) JOIN s USING (cohort_week) GROUP BY 1, 2, 3
