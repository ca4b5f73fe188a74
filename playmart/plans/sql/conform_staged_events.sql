SELECT artist, auth, firstName, gender, CAST(itemInSession AS INT) AS itemInSession, lastName, length, level,
       location, method, page, CAST(registration AS BIGINT) AS registration, CAST(sessionId AS INT) AS sessionId,
       song, CAST(status AS SMALLINT) AS status, ts, userAgent, CAST(NULLIF(userId, '') AS INT) AS userId
FROM play_log
