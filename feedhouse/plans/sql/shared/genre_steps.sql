genre_steps AS (
    SELECT genre_id, genre_id AS ancestor_id, parent_id, name, 1 AS lvl, [genre_id] AS visited
    FROM genre
    UNION ALL
    SELECT s.genre_id, g.genre_id, g.parent_id, g.name, lvl + 1, list_append(visited, g.genre_id)
    FROM genre_steps s JOIN genre g ON g.genre_id = s.parent_id
    WHERE NOT list_contains(visited, g.genre_id)
),
genre_walks AS (
    SELECT genre_id,
           arg_max(visited, lvl) AS visited,
           last(parent_id ORDER BY lvl) AS stopped_at,
           string_agg(name, ' --> ' ORDER BY lvl) AS parentage
    FROM genre_steps GROUP BY 1
)
