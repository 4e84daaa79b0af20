WITH RECURSIVE
-- include: accepted_genres
,
-- include: genre_steps
, merged AS (
    SELECT DISTINCT ON (genre_id) genre_id, parent_id, name
    FROM (FROM genre UNION ALL BY NAME FROM accepted_genres) ORDER BY delivery_id DESC NULLS LAST
),
merged_steps AS (
    SELECT genre_id, parent_id, name, [genre_id] AS visited FROM merged
    UNION ALL
    SELECT s.genre_id, g.parent_id, g.name, list_append(visited, g.genre_id)
    FROM merged_steps s JOIN merged g ON g.genre_id = s.parent_id
    WHERE NOT list_contains(visited, g.genre_id)
),
merged_walks AS (
    SELECT genre_id, string_agg(name, ' --> ' ORDER BY len(visited)) AS new_parentage
    FROM merged_steps GROUP BY 1
)
SELECT genre_id,
       parentage AS old_parentage,
       new_parentage,
       CASE WHEN genre.genre_id IS NULL THEN 'new'
            WHEN genre.name IS DISTINCT FROM merged.name
              OR genre.parent_id IS DISTINCT FROM merged.parent_id THEN 'own'
            ELSE 'inherited' END AS cause
FROM merged JOIN merged_walks USING (genre_id)
LEFT JOIN genre USING (genre_id) LEFT JOIN genre_walks USING (genre_id)
WHERE parentage IS DISTINCT FROM new_parentage
