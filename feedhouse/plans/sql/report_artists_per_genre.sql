WITH members AS (SELECT DISTINCT name, artist_id FROM genre_artist JOIN genre USING (genre_id))
SELECT name AS genre_name, count(*) AS artist_count FROM members GROUP BY 1 ORDER BY 1 NULLS FIRST
