SELECT min(genre_id) AS first_genre_id,
       arg_min(name, genre_id) AS genre_name,
       count(DISTINCT artist_id) AS artist_count
FROM genre_artist JOIN genre USING (genre_id)
GROUP BY strip_accents(upper(name))
