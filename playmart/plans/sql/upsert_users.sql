WITH r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS FIRST, level ASC NULLS LAST,
                  firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST) AS rn
           FROM play_log WHERE userId <> '')
SELECT CAST(userId AS INT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM r WHERE rn = 1
