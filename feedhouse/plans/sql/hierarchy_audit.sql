WITH RECURSIVE
-- include: genre_steps
SELECT genre_id,
       CASE WHEN stopped_at IS NULL THEN 'rooted'
            WHEN stopped_at = genre_id THEN 'on_cycle'
            WHEN list_contains(visited, stopped_at) THEN 'below_cycle'
            ELSE 'dangling' END AS status,
       CASE WHEN stopped_at IS NULL THEN visited[-1]
            WHEN list_contains(visited, stopped_at)
            THEN list_min(visited[list_position(visited, stopped_at):])
            ELSE stopped_at END AS top_id,
       len(visited)::INT AS depth
FROM genre_walks
