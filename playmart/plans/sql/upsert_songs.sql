WITH r AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY year DESC NULLS FIRST,
                  duration DESC NULLS FIRST, title ASC NULLS LAST, artist_id ASC NULLS LAST,
                  artist_name ASC NULLS LAST) AS rn
           FROM song_records)
SELECT song_id, title, artist_id, CAST(year AS INT) AS year, duration FROM r WHERE rn = 1
