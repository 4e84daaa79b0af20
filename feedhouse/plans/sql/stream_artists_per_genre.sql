SELECT name AS genre_name,
       count(DISTINCT artist_id) AS artist_count,
       count(DISTINCT artist_id) FILTER (is_primary = 1) AS primary_artist_count
FROM genre_artist JOIN genre USING (genre_id)
GROUP BY 1
