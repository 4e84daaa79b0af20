WITH RECURSIVE
-- include: genre_steps
SELECT genre_id,
       name AS genre_name,
       len(visited) - (stopped_at IS NULL)::INT AS number_of_parents,
       parentage,
       list_contains(visited, stopped_at) IS TRUE AS hits_cycle
FROM genre_walks JOIN genre USING (genre_id)
WHERE parentage IS NOT NULL
ORDER BY 2 NULLS FIRST
