WITH
-- include: accepted_genres
,
-- include: accepted_links
, moments AS (
    SELECT delivery_id AS moment, unnest([delivery_id - 1, delivery_id]) AS up_to
    FROM (SELECT delivery_id FROM genre_delta UNION SELECT delivery_id FROM genre_artist_delta)
),
named AS (
    SELECT moment, up_to, genre_id, last(name ORDER BY delivery_id NULLS FIRST) AS genre_name
    FROM moments, (FROM genre UNION ALL BY NAME FROM accepted_genres)
    WHERE delivery_id IS NULL OR delivery_id <= up_to
    GROUP BY 1, 2, 3
)
SELECT moment AS delivery_id,
       genre_name,
       count(DISTINCT artist_id) FILTER (up_to < moment) AS old_count,
       count(DISTINCT artist_id) FILTER (up_to = moment) AS new_count
FROM named JOIN (FROM genre_artist UNION ALL BY NAME FROM accepted_links) l USING (genre_id)
WHERE l.delivery_id IS NULL OR l.delivery_id <= up_to
GROUP BY 1, 2
HAVING old_count != new_count
