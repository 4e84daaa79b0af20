WITH RECURSIVE
-- include: genre_steps
SELECT ancestor_id AS genre_id,
       count(DISTINCT s.genre_id) AS subtree_genres,
       count(DISTINCT artist_id) FILTER (lvl = 1) AS direct_artists,
       count(DISTINCT artist_id) AS subtree_artists
FROM genre_steps s LEFT JOIN genre_artist USING (genre_id)
GROUP BY ancestor_id
