WITH r AS (SELECT DISTINCT * EXCLUDE (src_file) FROM song_records),
n AS (SELECT count(*)::BIGINT AS records FROM r)
SELECT c.column_name, n.records, c.nulls, c.blanks, c.zeros FROM n, (
  SELECT 'song_id' AS column_name, count(*) FILTER (WHERE song_id IS NULL)::BIGINT AS nulls,
         count(*) FILTER (WHERE regexp_matches(song_id, '^\s*$'))::BIGINT AS blanks, 0::BIGINT AS zeros FROM r
  UNION ALL SELECT 'artist_id', count(*) FILTER (WHERE artist_id IS NULL),
         count(*) FILTER (WHERE regexp_matches(artist_id, '^\s*$')), 0 FROM r
  UNION ALL SELECT 'artist_latitude', count(*) FILTER (WHERE artist_latitude IS NULL), 0, 0 FROM r
  UNION ALL SELECT 'artist_longitude', count(*) FILTER (WHERE artist_longitude IS NULL), 0, 0 FROM r
  UNION ALL SELECT 'artist_location', count(*) FILTER (WHERE artist_location IS NULL),
         count(*) FILTER (WHERE regexp_matches(artist_location, '^\s*$')), 0 FROM r
  UNION ALL SELECT 'artist_name', count(*) FILTER (WHERE artist_name IS NULL),
         count(*) FILTER (WHERE regexp_matches(artist_name, '^\s*$')), 0 FROM r
  UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL),
         count(*) FILTER (WHERE regexp_matches(title, '^\s*$')), 0 FROM r
  UNION ALL SELECT 'duration', count(*) FILTER (WHERE duration IS NULL), 0, 0 FROM r
  UNION ALL SELECT 'year', count(*) FILTER (WHERE year IS NULL), 0, count(*) FILTER (WHERE year = 0) FROM r
) c
