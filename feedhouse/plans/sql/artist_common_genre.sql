WITH RECURSIVE
-- include: genre_steps
, members AS (
    SELECT DISTINCT artist_id, genre_id
    FROM genre_artist JOIN genre_walks USING (genre_id) WHERE stopped_at IS NULL
),
totals AS (SELECT artist_id, count(*) AS genre_count FROM members GROUP BY 1),
covers AS (
    SELECT artist_id, ancestor_id, len(w.visited)::INT AS depth, count(*) AS genre_count
    FROM members JOIN genre_steps USING (genre_id) JOIN genre_walks w ON w.genre_id = ancestor_id
    GROUP BY 1, 2, 3
)
SELECT artist_id, genre_count, arg_max(ancestor_id, depth) AS common_genre_id, max(depth) AS depth
FROM totals LEFT JOIN covers USING (artist_id, genre_count)
GROUP BY 1, 2
