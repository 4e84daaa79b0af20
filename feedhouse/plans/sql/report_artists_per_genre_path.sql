WITH RECURSIVE
-- include: genre_steps
SELECT parentage, count(DISTINCT genre_id) AS genre_count, count(DISTINCT artist_id) AS artist_count
FROM genre_artist JOIN genre_walks USING (genre_id)
GROUP BY 1
