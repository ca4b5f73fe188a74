WITH l AS (SELECT text FROM landing_lines WHERE source = 'song_data')
SELECT json_extract_string(text, '$.song_id') AS song_id, json_extract_string(text, '$.artist_id') AS artist_id,
       CAST(NULLIF(json_extract_string(text, '$.num_songs'), '') AS DECIMAL(38, 9))::INT AS num_songs,
       CAST(NULLIF(json_extract_string(text, '$.artist_latitude'), '') AS DOUBLE) AS artist_latitude,
       CAST(NULLIF(json_extract_string(text, '$.artist_longitude'), '') AS DOUBLE) AS artist_longitude,
       json_extract_string(text, '$.artist_location') AS artist_location,
       json_extract_string(text, '$.artist_name') AS artist_name, json_extract_string(text, '$.title') AS title,
       CAST(NULLIF(json_extract_string(text, '$.duration'), '') AS DOUBLE) AS duration,
       CAST(NULLIF(json_extract_string(text, '$.year'), '') AS DECIMAL(38, 9))::SMALLINT AS year
FROM l
