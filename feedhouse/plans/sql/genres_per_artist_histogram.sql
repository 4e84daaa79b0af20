WITH per_artist AS (
    SELECT artist_id, is_actual_artist, count(DISTINCT genre_id) AS genre_count
    FROM artist LEFT JOIN genre_artist USING (artist_id) GROUP BY 1, 2
)
SELECT is_actual_artist, genre_count, count(*) AS artist_count FROM per_artist GROUP BY 1, 2
