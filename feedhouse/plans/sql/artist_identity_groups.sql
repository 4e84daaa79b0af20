WITH RECURSIVE ties AS (
    SELECT artist_id, unnest(['name ' || strip_accents(upper(nullif(name, ''))),
                              'url ' || nullif(view_url, '')]) AS tie
    FROM artist WHERE is_actual_artist = 1
),
spokes AS (
    SELECT artist_id AS a, min(artist_id) OVER (PARTITION BY tie) AS b FROM ties WHERE tie NOTNULL
),
edges AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached AS (
    SELECT a AS artist_id, a AS origin FROM edges GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = artist_id
)
SELECT artist_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY 1 QUALIFY group_size > 1
