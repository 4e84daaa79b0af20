WITH
-- include: artist_states
, versions AS (
    SELECT * FROM artist_states
    QUALIFY [name, is_actual_artist::TEXT, view_url] IS DISTINCT FROM
            lag([name, is_actual_artist::TEXT, view_url])
            OVER (PARTITION BY artist_id ORDER BY delivery_id NULLS FIRST)
)
SELECT artist_id,
       (row_number() OVER in_time)::INT AS version_no,
       name,
       is_actual_artist,
       view_url,
       delivery_id AS from_delivery_id,
       lead(delivery_id) OVER in_time AS to_delivery_id
FROM versions
WINDOW in_time AS (PARTITION BY artist_id ORDER BY delivery_id NULLS FIRST)
