WITH k AS (SELECT * FROM play_log WHERE userId <> ''),
c AS (SELECT userId, count(DISTINCT firstName)::BIGINT AS first_names, count(DISTINCT lastName)::BIGINT AS last_names,
             count(DISTINCT gender)::BIGINT AS genders, count(DISTINCT location)::BIGINT AS locations
      FROM k GROUP BY userId),
lt AS (SELECT userId, max(ts) AS t FROM k WHERE lastName IS NOT NULL GROUP BY userId),
n AS (SELECT k.userId, min(k.lastName) AS last_name_now FROM k JOIN lt ON k.userId = lt.userId
      AND k.ts IS NOT DISTINCT FROM lt.t WHERE k.lastName IS NOT NULL GROUP BY k.userId)
SELECT CAST(c.userId AS INT) AS user_id, first_names, last_names, genders, locations, last_name_now
FROM c LEFT JOIN n USING (userId)
WHERE first_names >= 2 OR last_names >= 2 OR genders >= 2 OR locations >= 2
