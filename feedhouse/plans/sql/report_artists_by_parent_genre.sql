WITH placed AS (
    SELECT child.genre_id, above.name AS parent_genre, child.name AS primary_genre
    FROM genre child JOIN genre above ON above.genre_id = child.parent_id
)
SELECT parent_genre, primary_genre, name AS artist_name, view_url AS url
FROM genre_artist JOIN placed USING (genre_id) JOIN artist USING (artist_id)
WHERE is_primary = 1 AND is_actual_artist = 1
ORDER BY ALL NULLS FIRST
