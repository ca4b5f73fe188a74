SELECT song_id, artist_id, CAST(num_songs AS INT) AS num_songs, artist_latitude, artist_longitude, artist_location,
       artist_name, title, duration, CAST(year AS SMALLINT) AS year
FROM song_records
