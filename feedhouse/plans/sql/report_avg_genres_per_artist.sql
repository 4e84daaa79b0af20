SELECT round(count(*) / nullif(count(DISTINCT artist_id), 0), 4) AS avg_number_of_genres
FROM genre_artist SEMI JOIN artist USING (artist_id)
