WITH l AS (SELECT file_path, line_no, text FROM landing_lines WHERE source = 'log_data' AND trim(text) <> ''),
j AS (SELECT file_path, line_no, TRY_CAST(text AS JSON) AS js FROM l),
v AS (SELECT file_path, line_no, js IS NULL OR json_type(js) <> 'OBJECT' AS malformed,
             CASE WHEN js IS NOT NULL AND json_type(js) = 'OBJECT' THEN js END AS text FROM j),
x AS (SELECT file_path, line_no, malformed, json_extract_string(text, '$.artist') AS artist, json_extract_string(text, '$.auth') AS auth,
       json_extract_string(text, '$.firstName') AS firstName, json_extract_string(text, '$.gender') AS gender,
       json_extract_string(text, '$.itemInSession') AS itemInSession, json_extract_string(text, '$.lastName') AS lastName,
       json_extract_string(text, '$.length') AS length, json_extract_string(text, '$.level') AS level,
       json_extract_string(text, '$.location') AS location, json_extract_string(text, '$.method') AS method,
       json_extract_string(text, '$.page') AS page, json_extract_string(text, '$.registration') AS registration,
       json_extract_string(text, '$.sessionId') AS sessionId, json_extract_string(text, '$.song') AS song,
       json_extract_string(text, '$.status') AS status, json_extract_string(text, '$.ts') AS ts,
       json_extract_string(text, '$.userAgent') AS userAgent, json_extract_string(text, '$.userId') AS userId FROM v),
c AS (SELECT file_path, line_no,
      CASE WHEN malformed THEN 'malformed'
           WHEN (NULLIF(userId, '') IS NOT NULL AND (TRY_CAST(NULLIF(userId, '') AS DECIMAL(38, 9)) IS NULL
                   OR TRY_CAST(NULLIF(userId, '') AS DECIMAL(38, 9)) <> floor(TRY_CAST(NULLIF(userId, '') AS DECIMAL(38, 9)))
                   OR TRY_CAST(NULLIF(userId, '') AS DECIMAL(38, 9)) NOT BETWEEN -2147483648 AND 2147483647))
             OR (NULLIF(ts, '') IS NOT NULL AND (TRY_CAST(NULLIF(ts, '') AS DECIMAL(38, 9)) IS NULL
                   OR TRY_CAST(NULLIF(ts, '') AS DECIMAL(38, 9)) <> floor(TRY_CAST(NULLIF(ts, '') AS DECIMAL(38, 9)))))
             OR (NULLIF(sessionId, '') IS NOT NULL AND (TRY_CAST(NULLIF(sessionId, '') AS DECIMAL(38, 9)) IS NULL
                   OR TRY_CAST(NULLIF(sessionId, '') AS DECIMAL(38, 9)) <> floor(TRY_CAST(NULLIF(sessionId, '') AS DECIMAL(38, 9)))
                   OR TRY_CAST(NULLIF(sessionId, '') AS DECIMAL(38, 9)) NOT BETWEEN -2147483648 AND 2147483647))
             OR (NULLIF(itemInSession, '') IS NOT NULL AND (TRY_CAST(NULLIF(itemInSession, '') AS DECIMAL(38, 9)) IS NULL
                   OR TRY_CAST(NULLIF(itemInSession, '') AS DECIMAL(38, 9)) <> floor(TRY_CAST(NULLIF(itemInSession, '') AS DECIMAL(38, 9)))
                   OR TRY_CAST(NULLIF(itemInSession, '') AS DECIMAL(38, 9)) NOT BETWEEN -2147483648 AND 2147483647))
             OR (NULLIF(registration, '') IS NOT NULL AND (TRY_CAST(NULLIF(registration, '') AS DECIMAL(38, 9)) IS NULL
                   OR TRY_CAST(NULLIF(registration, '') AS DECIMAL(38, 9)) <> floor(TRY_CAST(NULLIF(registration, '') AS DECIMAL(38, 9)))))
             OR (NULLIF(status, '') IS NOT NULL AND (TRY_CAST(NULLIF(status, '') AS DECIMAL(38, 9)) IS NULL
                   OR TRY_CAST(NULLIF(status, '') AS DECIMAL(38, 9)) <> floor(TRY_CAST(NULLIF(status, '') AS DECIMAL(38, 9)))
                   OR TRY_CAST(NULLIF(status, '') AS DECIMAL(38, 9)) NOT BETWEEN -32768 AND 32767))
             OR (NULLIF(length, '') IS NOT NULL AND TRY_CAST(NULLIF(length, '') AS DOUBLE) IS NULL) THEN 'bad_type'
           WHEN strlen(gender) > 1 OR strlen(level) > 10 OR strlen(method) > 10 OR strlen(firstName) > 30
             OR strlen(lastName) > 30 OR strlen(auth) > 30 OR strlen(location) > 50 OR strlen(page) > 50
             OR strlen(artist) > 500 OR strlen(song) > 500 OR strlen(userAgent) > 500 THEN 'too_long' END AS reason
      FROM x)
SELECT file_path, line_no, reason, count(*) OVER (PARTITION BY file_path)::BIGINT AS bad_lines_in_file
FROM c WHERE reason IS NOT NULL
