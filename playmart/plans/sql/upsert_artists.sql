WITH r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY year DESC NULLS FIRST,
                  CASE WHEN artist_latitude IS NULL THEN 0 ELSE 1 END DESC,
                  CASE WHEN artist_location IS NULL THEN 0 ELSE 1 END DESC,
                  artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
                  artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST) AS rn
           FROM song_records)
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM r WHERE rn = 1
