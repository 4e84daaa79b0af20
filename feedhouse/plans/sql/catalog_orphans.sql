SELECT 'missing_artist' AS problem, artist_id AS subject_id, count(*) AS reference_count
FROM genre_artist ANTI JOIN artist USING (artist_id) GROUP BY 2
UNION ALL
SELECT 'missing_genre', genre_id, count(*)
FROM genre_artist ANTI JOIN genre USING (genre_id) GROUP BY 2
UNION ALL
SELECT 'missing_parent', parent_id, count(*)
FROM genre WHERE parent_id NOT IN (SELECT genre_id FROM genre) GROUP BY 2
UNION ALL
SELECT 'unlinked_artist', artist_id, 0 FROM artist ANTI JOIN genre_artist USING (artist_id)
UNION ALL
SELECT 'unlinked_genre', genre_id, 0 FROM genre ANTI JOIN genre_artist USING (genre_id)
